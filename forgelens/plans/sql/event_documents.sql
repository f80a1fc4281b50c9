-- Complete event documents, one per id.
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
SELECT id, review, uuid, field, patchset, tag, event_date, name, bot, opened, closed, branch, project, patchsets, status, timeopen, dashboard FROM event_docs
