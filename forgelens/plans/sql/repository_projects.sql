-- Every repository with its lowest named project.
WITH named_maps AS (
    SELECT r.id, pr.project_id, pr.project_name
    FROM repositories r JOIN project_repositories pr ON pr.repository_name = r.uri
    WHERE r.type = 'git' AND pr.project_id IS NOT NULL AND pr.project_name IS NOT NULL
),
best_map AS (
    SELECT n.id, n.project_id, min(n.project_name) AS project_name
    FROM named_maps n
    WHERE n.project_id = (SELECT min(n2.project_id) FROM named_maps n2 WHERE n2.id = n.id)
    GROUP BY n.id, n.project_id
),
repo_rows AS (
    SELECT r.id AS repo_id, r.name AS repo_name, coalesce(b.project_id, 0) AS project_id,
           coalesce(b.project_name, 'Unclassified') AS project_name
    FROM repositories r LEFT JOIN best_map b ON b.id = r.id
)
SELECT repo_id, repo_name, project_id, project_name FROM repo_rows
