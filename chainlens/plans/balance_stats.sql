WITH {period_ledger},
g AS (
  SELECT address, txid, max(t) AS t, sum(CASE WHEN side = 'out' THEN sat ELSE -sat END) AS net
  FROM L WHERE address IS NOT NULL GROUP BY address, txid),
b AS (
  SELECT address,
         CAST(sum(net) OVER (PARTITION BY address ORDER BY t, txid
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 1e8 AS bal
  FROM g)
SELECT address, avg(bal) AS mean_balance, stddev_samp(bal) AS std_balance
FROM b GROUP BY address
