-- One review per number.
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
)
SELECT id, review, summary, submitter, status, uuid FROM review_rows
