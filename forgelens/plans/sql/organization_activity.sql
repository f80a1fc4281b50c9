SELECT org_id, date_trunc('month', done_at)::DATE AS month, min(org_name) AS org_name,
       count(*) FILTER (kind = 'commit') AS commits, count(*) FILTER (kind = 'review') AS reviews,
       count(*) FILTER (kind = 'event' AND field = 'Code-Review') AS votes, count(DISTINCT uuid) AS people
FROM {contribution_ledger} GROUP BY 1, 2
