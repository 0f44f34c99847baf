WITH {period_ledger}
SELECT txid, indexOut, CAST(sat AS DOUBLE) / 1e8 AS value, address,
       make_timestamp(t * 1000000) AS nTime
FROM e_out
