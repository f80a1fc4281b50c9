-- Hashes imported more than once.
SELECT rev AS hash, count(*) AS copies, count(DISTINCT repository_id) AS repositories, min(id) AS lowest_id
FROM scmlog GROUP BY rev HAVING count(*) > 1
