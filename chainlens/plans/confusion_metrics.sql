WITH {period_ledger}, {illicit_list}, {stand_in_scores},
c AS (
  SELECT count(CASE WHEN y = 0 AND NOT p > 0.5 THEN 1 END) AS tn,
         count(CASE WHEN y = 0 AND p > 0.5 THEN 1 END) AS fp,
         count(CASE WHEN y = 1 AND NOT p > 0.5 THEN 1 END) AS fn,
         count(CASE WHEN y = 1 AND p > 0.5 THEN 1 END) AS tp
  FROM sc),
m AS (
  SELECT tn, fp, fn, tp,
         coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
         coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall
  FROM c)
SELECT CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
       precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       (tp / nullif(CAST(tp + fn AS DOUBLE), 0) + tn / nullif(CAST(tn + fp AS DOUBLE), 0)) / 2 AS roc_auc
FROM m
