-- Shortened messages per commit.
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
candidates AS (
    SELECT s.id, s.rev, s.author_date, s.author_date_tz, s.date, s.date_tz, s.message,
           s.repository_id, br.uuid, e.organization_id, e."start" AS e_start,
           'master' AS branch_name
    FROM scmlog s
    JOIN master_commits m ON m.commit_id = s.id
    JOIN scm_bridge br ON br.people_id = s.author_id
    LEFT JOIN enrollments e ON e.uuid = br.uuid
    WHERE (e.id IS NULL OR e."start" IS NULL OR (e."start" < s.date AND s.date < e."end"))
    
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY rev
        ORDER BY id, e_start DESC NULLS LAST, coalesce(organization_id, 0),
                 CASE WHEN branch_name = 'master' THEN 0 ELSE 1 END, branch_name, uuid) AS rn
    FROM candidates
),
commit_rows AS (
    SELECT r.id, r.author_date AS date, r.date AS commit_date, r.uuid AS author_uuid,
           i.name || ' (' || coalesce(o.name, 'Unknown') || ')' AS name,
           coalesce(r.organization_id, 0) AS org_id, r.repository_id AS repo_id,
           left(ltrim(r.message, ' '), 30) AS message, r.rev AS hash,
           ((r.author_date_tz // 3600 + 12) % 24 + 24) % 24 - 12 AS tz,
           r.author_date_tz AS tz_orig,
           r.author_date - to_seconds(r.author_date_tz) AS utc_author,
           r.date - to_seconds(r.date_tz) AS utc_commit,
           coalesce(o.name, 'Unknown') AS org_name, r.branch_name, i.name AS author_name,
           'Dashboard' AS dashboard
    FROM ranked r
    LEFT JOIN organizations o ON o.id = r.organization_id
    LEFT JOIN identities i ON i.uuid = r.uuid
    WHERE r.rn = 1
)
SELECT id, message, hash FROM commit_rows
