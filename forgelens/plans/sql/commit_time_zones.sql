-- Normalised time zone hour and UTC times of every commit row.
SELECT id, ((author_date_tz // 3600 + 12) % 24 + 24) % 24 - 12 AS tz, author_date_tz AS tz_orig,
       author_date - to_seconds(author_date_tz) AS utc_author, date - to_seconds(date_tz) AS utc_commit
FROM scmlog
