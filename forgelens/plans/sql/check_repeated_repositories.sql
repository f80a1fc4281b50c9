-- Repositories mapped more than once for scm.
SELECT repository_name, count(*) AS number, min(project_id) AS project_id
FROM project_repositories
WHERE data_source = 'scm' AND repository_name IS NOT NULL
GROUP BY repository_name HAVING count(*) > 1
