-- Hashes lost entirely by the identity bridge.
WITH mapped AS (SELECT DISTINCT people_id FROM people_uidentities WHERE source = 'scm')
SELECT s.rev AS hash, count(*) AS copies
FROM scmlog s LEFT JOIN mapped m ON m.people_id = s.author_id
GROUP BY s.rev
HAVING NOT bool_or(m.people_id IS NOT NULL)
