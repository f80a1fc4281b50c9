-- Authors and organisations one by one, from the most commits down, until half is reached.
WITH docs AS (SELECT * FROM {commit_documents} WHERE bot IS DISTINCT FROM 1),
members AS (
  SELECT project_id, 'author' AS kind, author_uuid AS member, count(*) AS n FROM docs GROUP BY ALL
  UNION ALL
  SELECT project_id, 'org', org_id::VARCHAR, count(*) FROM docs WHERE org_id <> 0 GROUP BY ALL
), sums AS (
  SELECT *, sum(n) OVER (PARTITION BY project_id, kind) AS total, row_number() OVER w AS place, sum(n) OVER (w ROWS UNBOUNDED PRECEDING) AS running
  FROM members WINDOW w AS (PARTITION BY project_id, kind ORDER BY n DESC, member)
), halves AS (SELECT project_id, kind, count(*) AS many, min(place) FILTER (2 * running >= total) AS half FROM sums GROUP BY ALL)
SELECT d.project_id, min(d.project_name) AS project_name, count(*) AS commits, min(a.many) AS authors, min(a.half) AS half_authors,
       coalesce(min(o.many), 0) AS organizations, min(o.half) AS half_organizations
FROM docs d LEFT JOIN halves a ON a.project_id IS NOT DISTINCT FROM d.project_id AND a.kind = 'author'
LEFT JOIN halves o ON o.project_id IS NOT DISTINCT FROM d.project_id AND o.kind = 'org'
GROUP BY d.project_id
