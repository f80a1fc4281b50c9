-- Line counts per master hash, lowest qualifying id.
WITH master_commits AS (
    SELECT DISTINCT a.commit_id
    FROM actions a JOIN branches b ON a.branch_id = b.id
    WHERE b.name = 'master'
),
commit_line_rows AS (
    SELECT id, added, removed FROM (
        SELECT s.id, s.added, s.removed,
               row_number() OVER (PARTITION BY s.rev ORDER BY s.id) AS rn
        FROM scmlog s
        WHERE s.id IN (SELECT commit_id FROM master_commits)
          AND (s.added IS NOT NULL OR s.removed IS NOT NULL) 
    ) WHERE rn = 1
)
SELECT id, added, removed FROM commit_line_rows
