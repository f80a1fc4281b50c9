-- Branch each commit is reported under.
WITH reached AS (
    SELECT a.commit_id, b.id AS branch_id, b.name FROM actions a JOIN branches b ON a.branch_id = b.id
),
chosen AS (
    SELECT commit_id,
           CASE WHEN bool_or(name = 'master') THEN 'master' ELSE min(name) END AS branch_name,
           count(DISTINCT branch_id) AS branches
    FROM reached GROUP BY commit_id
)
SELECT c.commit_id AS id, min(r.branch_id) AS branch_id, c.branch_name, c.branches
FROM chosen c JOIN reached r ON r.commit_id = c.commit_id AND r.name = c.branch_name
GROUP BY c.commit_id, c.branch_name, c.branches
