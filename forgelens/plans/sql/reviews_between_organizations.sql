WITH ledger AS (SELECT * FROM {contribution_ledger})
SELECT r.org_id AS submitter_org, v.org_id AS reviewer_org, count(*) AS votes, count(DISTINCT v.review) AS reviews, count(DISTINCT v.uuid) AS reviewers
FROM ledger v JOIN ledger r ON r.review = v.review AND r.kind = 'review'
WHERE v.kind = 'event' AND v.field = 'Code-Review' GROUP BY 1, 2
