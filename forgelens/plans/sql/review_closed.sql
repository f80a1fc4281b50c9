-- Latest closing change per review.
WITH closed_rows AS (
    SELECT issue_id AS id, max(changed_on) AS closed FROM changes
    WHERE field = 'status' AND new_value IN ('MERGED', 'ABANDONED')
    GROUP BY issue_id
)
SELECT id, closed FROM closed_rows
