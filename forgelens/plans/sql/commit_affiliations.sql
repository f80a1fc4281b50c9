-- Employer of each commit's author on the commit date.
WITH scm_bridge AS (
    SELECT p.people_id, p.uuid
    FROM people_uidentities p
    WHERE p.source = 'scm' AND p.uuid IN (SELECT uuid FROM identities)
),
candidates AS (
    SELECT s.id, br.uuid, e.organization_id, e."start" AS e_start
    FROM scmlog s
    JOIN scm_bridge br ON br.people_id = s.author_id
    LEFT JOIN enrollments e ON e.uuid = br.uuid
    WHERE e.id IS NULL OR e."start" IS NULL OR (e."start" < s.date AND s.date < e."end")
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY e_start DESC NULLS LAST, coalesce(organization_id, 0), uuid) AS rn
    FROM candidates
)
SELECT r.id, r.uuid, coalesce(r.organization_id, 0) AS org_id, coalesce(o.name, 'Unknown') AS org_name
FROM ranked r LEFT JOIN organizations o ON o.id = r.organization_id
WHERE r.rn = 1
