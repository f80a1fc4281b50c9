-- uuids that share an account or an email address, followed over any number of links.
WITH RECURSIVE keyed AS (
  SELECT 'account ' || source || ' ' || people_id AS k, uuid FROM people_uidentities WHERE source IS NOT NULL
  UNION
  SELECT 'email ' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), uuid FROM identities
  WHERE regexp_replace(email, '\s+', '', 'g') <> ''
), reached(uuid, other) AS (
  SELECT uuid, uuid FROM keyed
  UNION
  SELECT r.uuid, b.uuid FROM reached r JOIN keyed a ON a.uuid = r.other JOIN keyed b ON b.k = a.k
)
SELECT uuid, min(other) AS person, count(*) AS members FROM reached GROUP BY uuid HAVING count(*) > 1
