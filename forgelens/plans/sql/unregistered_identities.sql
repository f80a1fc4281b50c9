-- Bridged uuids that are not registered.
SELECT p.uuid,
       count(DISTINCT CASE WHEN p.source = 'scm' THEN p.people_id END) AS scm_ids,
       count(DISTINCT CASE WHEN p.source = 'scr' THEN p.people_id END) AS scr_ids
FROM people_uidentities p
WHERE p.uuid NOT IN (SELECT uuid FROM identities)
GROUP BY p.uuid
