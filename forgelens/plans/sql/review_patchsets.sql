-- Distinct patchsets per review.
WITH patchset_rows AS (
    SELECT issue_id AS id, count(DISTINCT old_value) AS patchsets FROM changes
    WHERE old_value IS NOT NULL AND old_value <> ''
    GROUP BY issue_id
)
SELECT id, patchsets FROM patchset_rows
