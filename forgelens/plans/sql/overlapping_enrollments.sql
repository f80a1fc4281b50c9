-- Overlapping employment periods.
SELECT a.uuid, a.id AS first_id, b.id AS second_id, a.organization_id = b.organization_id AS same_organization
FROM enrollments a JOIN enrollments b ON a.uuid = b.uuid AND a.id < b.id
WHERE a."start" IS NOT NULL AND a."end" IS NOT NULL AND b."start" IS NOT NULL AND b."end" IS NOT NULL
  AND a."start" < b."end" AND b."start" < a."end"
