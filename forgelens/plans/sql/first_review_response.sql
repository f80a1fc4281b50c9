-- Hours from opening to first code-review vote.
WITH scr_bridge AS (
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
opened AS (SELECT id, opened FROM review_docs WHERE opened IS NOT NULL),
first_votes AS (
    SELECT o.id, min(c.changed_on) AS first_vote
    FROM opened o JOIN changes c ON c.issue_id = o.id
    WHERE c.field = 'Code-Review' AND c.changed_on >= o.opened
    GROUP BY o.id
)
SELECT o.id, o.opened, f.first_vote, date_diff('second', o.opened, f.first_vote) / 3600.0 AS hours
FROM opened o LEFT JOIN first_votes f ON f.id = o.id
