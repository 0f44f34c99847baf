WITH {period_ledger}, {illicit_list}, {stand_in_scores},
th AS (
  SELECT CAST(round(0.05 * i, 2) AS DOUBLE) AS threshold FROM range(1, 20) r(i)
  UNION ALL SELECT 0.99),
c AS (
  SELECT th.threshold,
         count(CASE WHEN y = 0 AND NOT p > th.threshold THEN 1 END) AS tn,
         count(CASE WHEN y = 0 AND p > th.threshold THEN 1 END) AS fp,
         count(CASE WHEN y = 1 AND NOT p > th.threshold THEN 1 END) AS fn,
         count(CASE WHEN y = 1 AND p > th.threshold THEN 1 END) AS tp
  FROM th CROSS JOIN sc GROUP BY th.threshold),
m AS (
  SELECT *, coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
            coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall
  FROM c)
SELECT threshold, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tp AS BIGINT) AS tp, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       (tp / nullif(CAST(tp + fn AS DOUBLE), 0) + tn / nullif(CAST(tn + fp AS DOUBLE), 0)) / 2 AS roc_auc
FROM m
