-- Person ids in use without a bridge row.
SELECT 'scm' AS source, s.author_id AS people_id, count(*) AS "rows"
FROM scmlog s
WHERE s.author_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM people_uidentities p WHERE p.source = 'scm' AND p.people_id = s.author_id)
GROUP BY s.author_id
UNION ALL
SELECT 'scr' AS source, x.pid AS people_id, count(*) AS "rows"
FROM (SELECT submitted_by AS pid FROM issues UNION ALL SELECT changed_by AS pid FROM changes) x
WHERE x.pid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM people_uidentities p WHERE p.source = 'scr' AND p.people_id = x.pid)
GROUP BY x.pid
