-- Latest opening change per review.
WITH opened_rows AS (
    SELECT issue_id AS id, max(changed_on) AS opened FROM changes
    WHERE field = 'Upload'
       OR (field = 'status' AND new_value = 'UPLOADED' AND try_cast(old_value AS DOUBLE) = 1)
    GROUP BY issue_id
)
SELECT id, opened FROM opened_rows
