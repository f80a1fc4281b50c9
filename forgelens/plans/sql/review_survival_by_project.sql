WITH docs AS (
  SELECT project, timeopen AS day, coalesce(status IN ('MERGED', 'ABANDONED'), false) AS done FROM {review_documents} WHERE timeopen >= 0
), days AS (SELECT project, day, count(*) AS decided FROM docs WHERE done GROUP BY 1, 2),
risk AS (
  SELECT d.project, d.day, d.decided, count(*) AS at_risk FROM days d
  JOIN docs o ON o.project IS NOT DISTINCT FROM d.project AND o.day >= d.day GROUP BY 1, 2, 3
)
SELECT a.project, a.day, a.at_risk, a.decided, product(1 - b.decided / b.at_risk) AS undecided_share
FROM risk a JOIN risk b ON b.project IS NOT DISTINCT FROM a.project AND b.day <= a.day GROUP BY 1, 2, 3, 4
