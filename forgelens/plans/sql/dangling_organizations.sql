-- Enrolled organisation ids without a row.
SELECT e.organization_id, count(*) AS enrollments, count(DISTINCT e.uuid) AS people
FROM enrollments e
WHERE e.organization_id NOT IN (SELECT id FROM organizations)
GROUP BY e.organization_id
