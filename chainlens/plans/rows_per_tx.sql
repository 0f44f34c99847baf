WITH {period_ledger},
n AS (
  SELECT txid,
         CAST(nullif(count(CASE WHEN side = 'in' THEN 1 END), 0) AS BIGINT) AS in_n,
         CAST(nullif(count(CASE WHEN side = 'out' THEN 1 END), 0) AS BIGINT) AS out_n
  FROM L GROUP BY txid)
SELECT txid, in_n, out_n, in_n + out_n AS tot_n FROM n
