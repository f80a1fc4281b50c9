-- Registered submitters.
WITH scr_bridge AS (
    SELECT p.people_id, p.uuid FROM people_uidentities p WHERE p.source = 'scr'
),
submitter_rows AS (
    SELECT u.uuid, i.name, i.is_bot AS bot FROM (
        SELECT DISTINCT br.uuid FROM issues s JOIN scr_bridge br ON br.people_id = s.submitted_by
    ) u JOIN identities i ON i.uuid = u.uuid
)
SELECT uuid, name, bot FROM submitter_rows
