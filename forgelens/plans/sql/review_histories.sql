WITH events AS (SELECT DISTINCT * FROM {review_events})
SELECT review, count(*) AS events, min(event_date) AS first_event, max(event_date) AS last_event,
       list({'id': id, 'uuid': uuid, 'field': field, 'patchset': patchset, 'tag': tag, 'event_date': event_date}
            ORDER BY patchset NULLS FIRST, event_date, id, uuid) AS history
FROM events GROUP BY review
