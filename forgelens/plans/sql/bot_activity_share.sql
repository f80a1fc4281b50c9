-- Share of commits and events made by bots.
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
),
scr_bridge AS (
    SELECT p.people_id, p.uuid FROM people_uidentities p WHERE p.source = 'scr'
),
review_rows AS (
    SELECT id, issue AS review, summary, submitted_by AS submitter, status, uuid FROM (
        SELECT i.id, i.issue, i.summary, i.submitted_by, i.status, br.uuid,
               row_number() OVER (PARTITION BY i.issue ORDER BY i.id, br.uuid) AS rn
        FROM issues i JOIN scr_bridge br ON br.people_id = i.submitted_by
        WHERE i.tracker_id IN (SELECT id FROM trackers)
    ) WHERE rn = 1
),
opened_rows AS (
    SELECT issue_id AS id, max(changed_on) AS opened FROM changes
    WHERE field = 'Upload'
       OR (field = 'status' AND new_value = 'UPLOADED' AND try_cast(old_value AS DOUBLE) = 1)
    GROUP BY issue_id
),
closed_rows AS (
    SELECT issue_id AS id, max(changed_on) AS closed FROM changes
    WHERE field = 'status' AND new_value IN ('MERGED', 'ABANDONED')
    GROUP BY issue_id
),
retrieval AS (SELECT max(retrieved_on) AS t FROM trackers),
time_rows AS (
    SELECT o.id, o.opened, coalesce(c.closed, r.t) AS closed,
           CAST(trunc(date_diff('second', o.opened, coalesce(c.closed, r.t)) / 86400.0) AS BIGINT) AS timeopen
    FROM opened_rows o LEFT JOIN closed_rows c ON c.id = o.id CROSS JOIN retrieval r
),
patchset_rows AS (
    SELECT issue_id AS id, count(DISTINCT old_value) AS patchsets FROM changes
    WHERE old_value IS NOT NULL AND old_value <> ''
    GROUP BY issue_id
),
submitter_rows AS (
    SELECT u.uuid, i.name, i.is_bot AS bot FROM (
        SELECT DISTINCT br.uuid FROM issues s JOIN scr_bridge br ON br.people_id = s.submitted_by
    ) u JOIN identities i ON i.uuid = u.uuid
),
review_docs AS (
    SELECT r.id, r.review, r.summary, r.submitter, r.status, r.uuid, i.branch, i.url,
           i.change_id AS githash, i.project, t.opened, t.closed, t.timeopen, p.patchsets,
           s.name, s.bot, 'Dashboard' AS dashboard
    FROM review_rows r
    LEFT JOIN issues i ON i.id = r.id
    LEFT JOIN time_rows t ON t.id = r.id
    LEFT JOIN patchset_rows p ON p.id = r.id
    LEFT JOIN submitter_rows s ON s.uuid = r.uuid
),
participant_rows AS (
    SELECT u.uuid, i.name, i.is_bot AS bot FROM (
        SELECT DISTINCT br.uuid FROM changes c JOIN scr_bridge br ON br.people_id = c.changed_by
    ) u JOIN identities i ON i.uuid = u.uuid
),
event_rows AS (
    SELECT c.id, i.issue AS review, br.uuid, c.field, c.old_value AS patchset, c.new_value AS tag,
           c.changed_on AS event_date
    FROM changes c
    JOIN issues i ON i.id = c.issue_id
    JOIN scr_bridge br ON br.people_id = c.changed_by
    WHERE c.field IS NOT NULL AND c.field <> 'Upload'
),
enriched AS (
    SELECT e.id, e.review, e.uuid, e.field, e.patchset, e.tag, e.event_date, p.name, p.bot,
           d.opened, d.closed, d.branch, d.project, d.patchsets, d.status, d.timeopen,
           'Dashboard' AS dashboard
    FROM event_rows e
    LEFT JOIN participant_rows p ON p.uuid = e.uuid
    LEFT JOIN review_docs d ON d.review = e.review
),
event_docs AS (
    SELECT id, review, uuid, field, patchset, tag, event_date, name, bot, opened, closed, branch, project, patchsets, status, timeopen, dashboard FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY uuid) AS rn
        FROM enriched WHERE id IS NOT NULL AND review IS NOT NULL AND uuid IS NOT NULL AND field IS NOT NULL AND patchset IS NOT NULL AND tag IS NOT NULL AND event_date IS NOT NULL AND name IS NOT NULL AND bot IS NOT NULL AND opened IS NOT NULL AND closed IS NOT NULL AND branch IS NOT NULL AND project IS NOT NULL AND patchsets IS NOT NULL AND status IS NOT NULL AND timeopen IS NOT NULL AND dashboard IS NOT NULL
    ) WHERE rn = 1
)
SELECT 'commits' AS kind, count(*) AS total, count(*) FILTER (WHERE bot = 1) AS by_bots,
       count(*) FILTER (WHERE bot IS NULL) AS unknown,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE bot = 1)) / count(*) END AS share
FROM commit_docs
UNION ALL
SELECT 'events', count(*), count(*) FILTER (WHERE bot = 1), count(*) FILTER (WHERE bot IS NULL),
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE bot = 1)) / count(*) END
FROM event_docs
