WITH entries AS (
  SELECT 'review' AS kind, r.id, r.uuid, i.submitted_on AS done_at, r.review, NULL::VARCHAR AS field FROM {reviews} r JOIN issues i ON i.id = r.id
  UNION ALL
  SELECT 'event', id, min(uuid), min(event_date), min(review), min(field) FROM {review_events} GROUP BY id
), employed AS (
  SELECT e.*, n.organization_id AS org FROM entries e
  LEFT JOIN enrollments n ON n.uuid = e.uuid AND (n.start IS NULL OR (n.start < done_at AND done_at < n."end"))
  QUALIFY row_number() OVER (PARTITION BY kind, e.id ORDER BY n.start DESC NULLS LAST, n.organization_id) = 1
)
SELECT 'commit' AS kind, id, author_uuid AS uuid, author_date AS done_at, org_id, org_name, NULL::VARCHAR AS review, NULL::VARCHAR AS field
FROM {commit_documents}
UNION ALL
SELECT kind, e.id, uuid, done_at, coalesce(org, 0), coalesce(o.name, 'Unknown'), review, field FROM employed e LEFT JOIN organizations o ON o.id = org
