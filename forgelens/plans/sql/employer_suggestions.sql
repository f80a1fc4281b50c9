WITH people AS (
  SELECT uuid, CASE WHEN contains(email, '@') THEN nullif(lower(regexp_replace(string_split(email, '@')[-1], '^\s+|\s+$', '', 'g')), '') END AS domain
  FROM identities
), employed AS (SELECT DISTINCT uuid, organization_id AS org FROM enrollments),
totals AS (SELECT domain, count(DISTINCT uuid) AS total FROM people JOIN employed USING (uuid) WHERE domain IS NOT NULL GROUP BY domain),
best AS (
  SELECT domain, o.id, o.name, count(DISTINCT uuid) AS many FROM people JOIN employed USING (uuid) JOIN organizations o ON o.id = org
  WHERE domain IS NOT NULL GROUP BY domain, o.id, o.name QUALIFY row_number() OVER (PARTITION BY domain ORDER BY many DESC, o.id) = 1
), commits AS (SELECT author_uuid AS uuid, count(*) AS n FROM {commit_documents} GROUP BY 1)
SELECT p.uuid, p.domain, coalesce(n, 0) AS commits, id AS org_id, name AS org_name, coalesce(many, 0) AS colleagues, many / total AS share
FROM people p LEFT JOIN best USING (domain) LEFT JOIN totals USING (domain) LEFT JOIN commits USING (uuid)
WHERE p.uuid NOT IN (SELECT uuid FROM employed)
