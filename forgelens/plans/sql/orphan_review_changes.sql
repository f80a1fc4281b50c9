-- Changes of missing reviews.
SELECT issue_id, count(*) AS changes, min(changed_on) AS first_change, max(changed_on) AS last_change
FROM changes WHERE issue_id NOT IN (SELECT id FROM issues) GROUP BY issue_id
