WITH docs AS (SELECT id, project, closed FROM {review_documents} WHERE opened IS NOT NULL),
turns AS (
  SELECT DISTINCT issue_id, id, changed_on, field <> 'Code-Review' AS uploaded FROM changes
  WHERE field = 'Upload' OR (field = 'status' AND new_value = 'UPLOADED') OR (field = 'Code-Review' AND try_cast(new_value AS DOUBLE) < 0)
), timed AS (
  SELECT *, lead(changed_on) OVER (PARTITION BY issue_id ORDER BY changed_on, id) AS next_at,
         min(changed_on) FILTER (uploaded) OVER (PARTITION BY issue_id) AS begun FROM turns
), lasted AS (
  SELECT d.id, uploaded, greatest(epoch_us(least(coalesce(next_at, closed), closed)) - epoch_us(changed_on), 0) / 3.6e9 AS hours
  FROM docs d JOIN timed t ON t.issue_id = d.id WHERE changed_on >= begun
)
SELECT d.id, any_value(d.project) AS project,
       CASE WHEN any_value(closed) IS NOT NULL THEN coalesce(sum(hours) FILTER (uploaded), 0) END AS reviewer_hours,
       CASE WHEN any_value(closed) IS NOT NULL THEN coalesce(sum(hours) FILTER (NOT uploaded), 0) END AS submitter_hours
FROM docs d LEFT JOIN lasted l ON l.id = d.id GROUP BY d.id
