WITH {period_ledger}, {illicit_list}, {stand_in_scores},
s AS (SELECT DISTINCT p AS threshold FROM sc),
c AS (
  SELECT s.threshold,
         count(CASE WHEN sc.y = 1 AND sc.p >= s.threshold THEN 1 END) AS tp,
         count(CASE WHEN sc.y = 0 AND sc.p >= s.threshold THEN 1 END) AS fp
  FROM s CROSS JOIN sc GROUP BY s.threshold),
curve AS (
  SELECT CAST(threshold AS DOUBLE) AS threshold,
         tp / nullif(CAST(tp + fp AS DOUBLE), 0) AS precision,
         coalesce(tp / nullif(CAST((SELECT count(*) FROM sc WHERE y = 1) AS DOUBLE), 0), 0) AS recall
  FROM c)
SELECT threshold, precision, recall FROM curve
WHERE recall >= 0.97
ORDER BY precision DESC, threshold ASC
LIMIT 1
