-- Person ids bridged to several uuids.
SELECT source, people_id, count(DISTINCT uuid) AS uuids FROM people_uidentities
WHERE source IS NOT NULL GROUP BY source, people_id HAVING count(DISTINCT uuid) > 1
