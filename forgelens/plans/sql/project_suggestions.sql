WITH docs AS (SELECT DISTINCT repo_id, project_id, author_uuid FROM {commit_documents} WHERE bot IS DISTINCT FROM 1),
repos AS (SELECT * FROM {repository_projects}),
own AS (SELECT r.repo_id, r.repo_name, d.author_uuid FROM repos r LEFT JOIN docs d USING (repo_id) WHERE r.project_id = 0),
projects AS (SELECT DISTINCT project_id, author_uuid FROM docs WHERE project_id <> 0),
sizes AS (SELECT project_id, count(*) AS size FROM projects GROUP BY 1),
people AS (SELECT repo_id, any_value(repo_name) AS repo_name, count(author_uuid) AS people FROM own GROUP BY 1),
best AS (
  SELECT repo_id, project_id, count(*) AS shared, count(*) / (any_value(people) + any_value(size) - count(*)) AS similarity
  FROM own JOIN projects USING (author_uuid) JOIN sizes USING (project_id) JOIN people USING (repo_id) GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, project_id) = 1
)
SELECT repo_id, repo_name, people, b.project_id, (SELECT min(project_name) FROM repos r WHERE r.project_id = b.project_id) AS project_name, shared, similarity
FROM people LEFT JOIN best b USING (repo_id)
