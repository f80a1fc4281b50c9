-- Review numbers imported more than once.
SELECT issue AS review, count(*) AS "rows", min(id) AS lowest_id FROM issues GROUP BY issue HAVING count(*) > 1
