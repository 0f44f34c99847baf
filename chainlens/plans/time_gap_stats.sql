WITH {period_ledger},
v AS (
  SELECT address, 'all' AS variant, t FROM L WHERE address IS NOT NULL
  UNION ALL
  SELECT address, side, t FROM L WHERE address IS NOT NULL),
g AS (
  SELECT address, variant,
         (t - lag(t) OVER (PARTITION BY address, variant ORDER BY t)) / 60.0 AS gap
  FROM v)
SELECT address,
       avg(CASE WHEN variant = 'all' THEN gap END) AS mean_time_diff_transaction,
       avg(CASE WHEN variant = 'in' THEN gap END) AS mean_time_diff_transaction_sender,
       avg(CASE WHEN variant = 'out' THEN gap END) AS mean_time_diff_transaction_receiver,
       stddev_samp(CASE WHEN variant = 'all' THEN gap END) AS std_time_diff_transaction,
       stddev_samp(CASE WHEN variant = 'in' THEN gap END) AS std_time_diff_transaction_sender,
       stddev_samp(CASE WHEN variant = 'out' THEN gap END) AS std_time_diff_transaction_receiver
FROM g GROUP BY address
