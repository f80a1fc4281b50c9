-- The latest status before every month's end, looked up for every review and month.
WITH retrieved AS (SELECT max(retrieved_on) AS t FROM trackers),
kept AS (SELECT r.id, i.submitted_on, i.project FROM {reviews} r JOIN issues i ON i.id = r.id),
months AS (
  SELECT m::DATE AS month, CASE WHEN m = date_trunc('month', t) THEN t ELSE m + INTERVAL 1 MONTH END AS t
  FROM retrieved, generate_series((SELECT date_trunc('month', min(submitted_on)) FROM kept)::TIMESTAMP, date_trunc('month', t)::TIMESTAMP, INTERVAL 1 MONTH) AS g(m)
), states AS (
  SELECT k.*, month, t, c.new_value FROM kept k JOIN months ON submitted_on < t
  LEFT JOIN changes c ON c.issue_id = k.id AND c.field = 'status' AND c.changed_on < t
  QUALIFY row_number() OVER (PARTITION BY k.id, month ORDER BY c.changed_on DESC NULLS LAST, c.id DESC) = 1
)
SELECT project, month, count(*) AS open_reviews, avg((epoch_us(t) - epoch_us(submitted_on)) / 8.64e10) AS mean_age_days
FROM states WHERE new_value IS NULL OR new_value NOT IN ('MERGED', 'ABANDONED') GROUP BY project, month
