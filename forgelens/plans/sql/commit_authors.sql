-- Registered master authors with dense ids in binary uuid order.
WITH scm_bridge AS (
    SELECT p.people_id, p.uuid
    FROM people_uidentities p
    WHERE p.source = 'scm' AND p.uuid IN (SELECT uuid FROM identities)
),
master_commits AS (
    SELECT DISTINCT a.commit_id
    FROM actions a JOIN branches b ON a.branch_id = b.id
    WHERE b.name = 'master'
),
author_uuids AS (
    SELECT DISTINCT br.uuid
    FROM scmlog s JOIN scm_bridge br ON br.people_id = s.author_id
    WHERE s.id IN (SELECT commit_id FROM master_commits)
),
author_rows AS (
    SELECT u.uuid, i.name, i.is_bot AS bot, row_number() OVER (ORDER BY u.uuid) - 1 AS id
    FROM author_uuids u JOIN identities i ON i.uuid = u.uuid
)
SELECT uuid, name, bot, id FROM author_rows
