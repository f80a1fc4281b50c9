-- Open reviews each person has voted on.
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
event_rows AS (
    SELECT c.id, i.issue AS review, br.uuid, c.field, c.old_value AS patchset, c.new_value AS tag,
           c.changed_on AS event_date
    FROM changes c
    JOIN issues i ON i.id = c.issue_id
    JOIN scr_bridge br ON br.people_id = c.changed_by
    WHERE c.field IS NOT NULL AND c.field <> 'Upload'
),
votes AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY uuid) AS rn FROM event_rows WHERE field = 'Code-Review')
    WHERE rn = 1
)
SELECT v.uuid, max(i.name) AS name, count(DISTINCT v.review) AS open_reviews, count(*) AS votes
FROM votes v JOIN review_rows r ON r.review = v.review AND r.status = 'NEW' LEFT JOIN identities i ON i.uuid = v.uuid
GROUP BY v.uuid
