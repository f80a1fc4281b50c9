-- Wide commit documents of the default community.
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
),
commit_line_rows AS (
    SELECT id, added, removed FROM (
        SELECT s.id, s.added, s.removed,
               row_number() OVER (PARTITION BY s.rev ORDER BY s.id) AS rn
        FROM scmlog s
        WHERE s.id IN (SELECT commit_id FROM master_commits)
          AND (s.added IS NOT NULL OR s.removed IS NOT NULL) 
    ) WHERE rn = 1
),
author_uuids AS (
    SELECT DISTINCT br.uuid
    FROM scmlog s JOIN scm_bridge br ON br.people_id = s.author_id
    WHERE s.id IN (SELECT commit_id FROM master_commits)
),
author_rows AS (
    SELECT u.uuid, i.name, i.is_bot AS bot, row_number() OVER (ORDER BY u.uuid) - 1 AS id
    FROM author_uuids u JOIN identities i ON i.uuid = u.uuid
),
named_maps AS (
    SELECT r.id, pr.project_id, pr.project_name
    FROM repositories r JOIN project_repositories pr ON pr.repository_name = r.uri
    WHERE r.type = 'git' AND pr.project_id IS NOT NULL AND pr.project_name IS NOT NULL
),
best_map AS (
    SELECT n.id, n.project_id, min(n.project_name) AS project_name
    FROM named_maps n
    WHERE n.project_id = (SELECT min(n2.project_id) FROM named_maps n2 WHERE n2.id = n.id)
    GROUP BY n.id, n.project_id
),
repo_rows AS (
    SELECT r.id AS repo_id, r.name AS repo_name, coalesce(b.project_id, 0) AS project_id,
           coalesce(b.project_name, 'Unclassified') AS project_name
    FROM repositories r LEFT JOIN best_map b ON b.id = r.id
),
commit_docs AS (
    SELECT c.id, c.date AS author_date, c.commit_date, c.utc_author, c.utc_commit, c.message,
           c.hash, c.tz, c.author_uuid, c.author_name, a.bot, l.added, l.removed, c.org_id,
           c.org_name, c.repo_id, rp.repo_name, rp.project_id, rp.project_name, c.branch_name,
           c.dashboard
    FROM commit_rows c
    LEFT JOIN commit_line_rows l ON l.id = c.id
    LEFT JOIN repo_rows rp ON rp.repo_id = c.repo_id
    LEFT JOIN author_rows a ON a.uuid = c.author_uuid
)
SELECT id, author_date, commit_date, utc_author, utc_commit, message, hash, tz, author_uuid, author_name, bot, added, removed, org_id, org_name, repo_id, repo_name, project_id, project_name, branch_name, dashboard FROM commit_docs
