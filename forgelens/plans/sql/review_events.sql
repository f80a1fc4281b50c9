-- Review events.
WITH scr_bridge AS (
    SELECT p.people_id, p.uuid FROM people_uidentities p WHERE p.source = 'scr'
),
event_rows AS (
    SELECT c.id, i.issue AS review, br.uuid, c.field, c.old_value AS patchset, c.new_value AS tag,
           c.changed_on AS event_date
    FROM changes c
    JOIN issues i ON i.id = c.issue_id
    JOIN scr_bridge br ON br.people_id = c.changed_by
    WHERE c.field IS NOT NULL AND c.field <> 'Upload'
)
SELECT id, review, uuid, field, patchset, tag, event_date FROM event_rows
