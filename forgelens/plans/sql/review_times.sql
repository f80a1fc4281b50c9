-- Opening, closing and whole days open.
WITH opened_rows AS (
    SELECT issue_id AS id, max(changed_on) AS opened FROM changes
    WHERE field = 'Upload'
       OR (field = 'status' AND new_value = 'UPLOADED' AND try_cast(old_value AS DOUBLE) = 1)
    GROUP BY issue_id
),
closed_rows AS (
    SELECT issue_id AS id, max(changed_on) AS closed FROM changes
    WHERE field = 'status' AND new_value IN ('MERGED', 'ABANDONED')
    GROUP BY issue_id
),
retrieval AS (SELECT max(retrieved_on) AS t FROM trackers),
time_rows AS (
    SELECT o.id, o.opened, coalesce(c.closed, r.t) AS closed,
           CAST(trunc(date_diff('second', o.opened, coalesce(c.closed, r.t)) / 86400.0) AS BIGINT) AS timeopen
    FROM opened_rows o LEFT JOIN closed_rows c ON c.id = o.id CROSS JOIN retrieval r
)
SELECT id, opened, closed, timeopen FROM time_rows
