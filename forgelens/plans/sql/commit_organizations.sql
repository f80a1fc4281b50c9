-- Organisations employing an author at commit time, plus Unknown.
WITH scm_bridge AS (
    SELECT p.people_id, p.uuid
    FROM people_uidentities p
    WHERE p.source = 'scm' AND p.uuid IN (SELECT uuid FROM identities)
),
used AS (
    SELECT DISTINCT e.organization_id
    FROM scmlog s
    JOIN scm_bridge br ON br.people_id = s.author_id
    JOIN enrollments e ON e.uuid = br.uuid
    WHERE s.id IN (SELECT a.commit_id FROM actions a JOIN branches b ON a.branch_id = b.id)
      AND (e."start" IS NULL OR (e."start" < s.date AND s.date < e."end"))
)
SELECT CAST(0 AS BIGINT) AS org_id, 'Unknown' AS org_name
UNION ALL
SELECT o.id AS org_id, o.name AS org_name FROM organizations o WHERE o.id IN (SELECT organization_id FROM used)
