-- Both source checks with verdicts.
WITH mapped AS (SELECT DISTINCT people_id FROM people_uidentities WHERE source = 'scm'),
per_rev AS (
    SELECT s.rev, bool_or(m.people_id IS NOT NULL) AS is_mapped
    FROM scmlog s LEFT JOIN mapped m ON m.people_id = s.author_id GROUP BY s.rev
),
repeated AS (
    SELECT repository_name FROM project_repositories
    WHERE data_source = 'scm' AND repository_name IS NOT NULL
    GROUP BY repository_name HAVING count(*) > 1
)
SELECT 'repeated_repositories' AS "check", (SELECT count(*) FROM repeated) AS offenders,
       CAST(NULL AS BIGINT) AS "before", CAST(NULL AS BIGINT) AS "after",
       (SELECT count(*) FROM repeated) = 0 AS passed
UNION ALL
SELECT 'unmapped_commits', count(*) FILTER (WHERE NOT is_mapped), count(*),
       count(*) FILTER (WHERE is_mapped), count(*) FILTER (WHERE NOT is_mapped) = 0
FROM per_rev
