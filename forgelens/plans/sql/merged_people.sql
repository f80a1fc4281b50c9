-- Identities after the proposed merges, with their accounts in the merged bridge.
WITH proposals AS (SELECT * FROM {identity_merge_proposals}),
merged AS (
  SELECT coalesce(p.person, i.uuid) AS uuid, arg_min(i.name, i.uuid) AS name, arg_min(i.email, i.uuid) AS email,
         max(i.is_bot) AS is_bot, coalesce(max(p.members), 1) AS members
  FROM identities i LEFT JOIN proposals p USING (uuid) GROUP BY 1
), accounts AS (
  SELECT coalesce(p.person, b.uuid) AS uuid, count(DISTINCT people_id) FILTER (source = 'scm') AS scm_accounts,
         count(DISTINCT people_id) FILTER (source = 'scr') AS scr_accounts
  FROM people_uidentities b LEFT JOIN proposals p USING (uuid) GROUP BY 1
)
SELECT uuid, name, email, is_bot, members, coalesce(scm_accounts, 0) AS scm_accounts, coalesce(scr_accounts, 0) AS scr_accounts
FROM merged LEFT JOIN accounts USING (uuid)
