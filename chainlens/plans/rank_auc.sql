WITH {period_ledger}, {illicit_list}, {stand_in_scores},
pos AS (SELECT p FROM sc WHERE y = 1),
neg AS (SELECT p FROM sc WHERE y = 0),
w AS (
  SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS won
  FROM pos CROSS JOIN neg)
SELECT w.won / nullif(CAST((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg) AS DOUBLE), 0) AS auc,
       CAST((SELECT count(*) FROM pos) AS BIGINT) AS n_pos,
       CAST((SELECT count(*) FROM neg) AS BIGINT) AS n_neg
FROM w
