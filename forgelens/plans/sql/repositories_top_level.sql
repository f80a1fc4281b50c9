-- Every repository under the top-level project.
SELECT id AS repo_id, name AS repo_name, CAST(0 AS BIGINT) AS project_id, 'Top level' AS project_name FROM repositories
