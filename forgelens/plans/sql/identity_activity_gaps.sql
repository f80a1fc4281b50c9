WITH entries AS (
  SELECT l.kind, l.id, l.uuid, l.done_at, coalesce(c.project_name, i.project) AS project
  FROM {contribution_ledger} l
  LEFT JOIN {commit_documents} c ON l.kind = 'commit' AND c.id = l.id
  LEFT JOIN {reviews} r ON r.review = l.review LEFT JOIN issues i ON i.id = r.id
  WHERE l.done_at >= TIMESTAMP '1970-01-02' AND coalesce(l.done_at <= (SELECT max(retrieved_on) FROM trackers), true)
), ordered AS (
  SELECT *, lag(done_at) OVER (PARTITION BY uuid ORDER BY done_at, kind, id) AS left_at FROM entries
)
SELECT uuid, p.name, left_at, done_at AS back_at, CAST(trunc(date_diff('second', left_at, done_at) / 86400.0) AS BIGINT) AS days, kind, project
FROM ordered LEFT JOIN identities p USING (uuid) WHERE left_at < done_at
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY done_at - left_at DESC, left_at) = 1
