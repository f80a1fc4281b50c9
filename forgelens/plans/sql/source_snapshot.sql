-- Rows read per source table and NULLs where none are promised.
SELECT 'scmlog' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "author_date" IS NULL OR "author_id" IS NULL OR "date" IS NULL OR "id" IS NULL OR "repository_id" IS NULL OR "rev" IS NULL) AS filled_nulls FROM scmlog
UNION ALL
SELECT 'actions' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "branch_id" IS NULL OR "commit_id" IS NULL OR "file_id" IS NULL OR "id" IS NULL OR "type" IS NULL) AS filled_nulls FROM actions
UNION ALL
SELECT 'branches' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "id" IS NULL OR "name" IS NULL) AS filled_nulls FROM branches
UNION ALL
SELECT 'repositories' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "id" IS NULL OR "name" IS NULL OR "uri" IS NULL) AS filled_nulls FROM repositories
UNION ALL
SELECT 'project_repositories' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "data_source" IS NULL OR "repository_name" IS NULL) AS filled_nulls FROM project_repositories
UNION ALL
SELECT 'people_uidentities' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "people_id" IS NULL OR "uuid" IS NULL) AS filled_nulls FROM people_uidentities
UNION ALL
SELECT 'identities' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "uuid" IS NULL) AS filled_nulls FROM identities
UNION ALL
SELECT 'enrollments' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "id" IS NULL OR "organization_id" IS NULL OR "uuid" IS NULL) AS filled_nulls FROM enrollments
UNION ALL
SELECT 'organizations' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "id" IS NULL) AS filled_nulls FROM organizations
UNION ALL
SELECT 'issues' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "id" IS NULL OR "issue" IS NULL OR "submitted_on" IS NULL OR "tracker_id" IS NULL) AS filled_nulls FROM issues
UNION ALL
SELECT 'changes' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "changed_on" IS NULL OR "id" IS NULL OR "issue_id" IS NULL OR "new_value" IS NULL) AS filled_nulls FROM changes
UNION ALL
SELECT 'trackers' AS "table", count(*) AS "rows", count(*) FILTER (WHERE "id" IS NULL OR "type" IS NULL) AS filled_nulls FROM trackers
