WITH named AS (
  SELECT d.id, d.hash, d.branch_name, 'I' || lower(regexp_extract(list_filter(string_split(s.message, chr(10)),
         lambda x: regexp_full_match(x, '\s*change-id:\s*i[0-9a-f]{40}\s*', 'i'))[-1], '([0-9a-fA-F]{40})\s*$', 1)) AS change_id
  FROM {commit_documents} d JOIN scmlog s ON s.id = d.id
)
SELECT n.id, n.hash, n.change_id, r.id AS review_id, r.review, r.status,
       CASE WHEN r.id IS NOT NULL THEN 'reviewed' WHEN n.change_id IS NOT NULL THEN 'unknown_change' ELSE 'no_change_id' END AS link
FROM named n LEFT JOIN {review_documents} r ON lower(r.githash) = lower(n.change_id)
QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY coalesce(r.branch = n.branch_name, false) DESC, coalesce(r.status = 'MERGED', false) DESC, r.id) = 1
