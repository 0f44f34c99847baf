WITH {period_ledger}
SELECT txid, side,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT address) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(address) AS BIGINT) AS n_null
FROM L GROUP BY txid, side
