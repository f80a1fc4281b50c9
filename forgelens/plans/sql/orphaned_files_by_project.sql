WITH retrieved AS (SELECT max(retrieved_on) AS t FROM trackers),
touched AS (
  SELECT a.file_id, a.id AS action, a.type, d.* EXCLUDE (id) FROM {commit_documents} d
  JOIN actions a ON a.commit_id = d.id JOIN branches b ON b.id = a.branch_id AND b.name = 'master'
), latest AS (
  SELECT * FROM touched QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY commit_date DESC, action DESC) = 1
), around AS (
  SELECT DISTINCT uuid FROM {contribution_ledger}, retrieved WHERE done_at BETWEEN t - INTERVAL 365 DAY AND t
), left_authors AS (
  SELECT file_id, count(DISTINCT author_uuid) AS n FROM touched WHERE bot IS DISTINCT FROM 1 AND author_uuid IN (SELECT uuid FROM around) GROUP BY 1
)
SELECT project_id, min(project_name) AS project_name, count(*) AS files, count(*) FILTER (n IS NULL) AS orphaned, count(*) FILTER (n = 1) AS one_person
FROM latest LEFT JOIN left_authors USING (file_id), retrieved WHERE type <> 'D' AND t IS NOT NULL GROUP BY project_id
