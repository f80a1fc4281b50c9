-- Gerrit attributes per review.
SELECT branch, url, change_id AS githash, project, id FROM issues
