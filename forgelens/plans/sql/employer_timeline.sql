-- Every stretch between two moments of a person is compared with all of their periods.
WITH held AS (
  SELECT DISTINCT uuid, organization_id AS org, start, CASE WHEN start IS NOT NULL THEN "end" END AS fin
  FROM enrollments WHERE start IS NULL OR start < "end"
), moments AS (
  SELECT uuid, start AS t FROM held WHERE start IS NOT NULL
  UNION SELECT uuid, fin FROM held WHERE fin IS NOT NULL
  UNION SELECT uuid, '-infinity'::TIMESTAMP FROM held
), stretches AS (
  SELECT uuid, t, coalesce(lead(t) OVER (PARTITION BY uuid ORDER BY t), 'infinity'::TIMESTAMP) AS u FROM moments
), won AS (
  SELECT s.*, h.org FROM stretches s JOIN held h ON h.uuid = s.uuid AND (h.start IS NULL OR (h.start <= s.t AND s.u <= h.fin))
  QUALIFY row_number() OVER (PARTITION BY s.uuid, s.t ORDER BY h.start DESC NULLS LAST, h.org) = 1
), marked AS (
  SELECT *, CASE WHEN lag(org) OVER w = org AND lag(u) OVER w = t THEN 0 ELSE 1 END AS fresh FROM won WINDOW w AS (PARTITION BY uuid ORDER BY t)
), runs AS (SELECT *, sum(fresh) OVER (PARTITION BY uuid ORDER BY t) AS run FROM marked)
SELECT uuid, nullif(min(t), '-infinity'::TIMESTAMP) AS valid_from, nullif(max(u), 'infinity'::TIMESTAMP) AS valid_to,
       org AS org_id, coalesce(any_value(o.name), 'Unknown') AS org_name
FROM runs LEFT JOIN organizations o ON o.id = org GROUP BY uuid, run, org
