-- Commits lost to the enrollment test.
WITH scm_bridge AS (
    SELECT p.people_id, p.uuid
    FROM people_uidentities p
    WHERE p.source = 'scm' AND p.uuid IN (SELECT uuid FROM identities)
),
at_risk AS (
    SELECT DISTINCT s.id, s.rev, s.date, br.uuid
    FROM scmlog s JOIN scm_bridge br ON br.people_id = s.author_id
    WHERE s.id IN (SELECT a.commit_id FROM actions a JOIN branches b ON b.id = a.branch_id)
),
sizes AS (SELECT uuid, count(*) AS n FROM enrollments GROUP BY uuid),
per_commit AS (
    SELECT r.id, r.rev, bool_and(z.n IS NOT NULL) AS all_enrolled, sum(z.n) AS enrollments
    FROM at_risk r LEFT JOIN sizes z ON z.uuid = r.uuid
    GROUP BY r.id, r.rev
),
covered AS (
    SELECT DISTINCT r.id FROM at_risk r JOIN enrollments e ON e.uuid = r.uuid
    WHERE e."start" IS NULL OR (e."start" < r.date AND r.date < e."end")
)
SELECT id, rev AS hash, CAST(enrollments AS BIGINT) AS enrollments
FROM per_commit WHERE all_enrolled AND id NOT IN (SELECT id FROM covered)
