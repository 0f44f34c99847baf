WITH {period_ledger},
fee AS (
  SELECT txid,
         CASE WHEN count(CASE WHEN side = 'out' THEN 1 END) > 0
              THEN coalesce(sum(CASE WHEN side = 'in' THEN sat END), 0)
                   - coalesce(sum(CASE WHEN side = 'out' THEN sat END), 0) END AS fee_sat
  FROM L GROUP BY txid
  HAVING count(CASE WHEN side = 'in' THEN 1 END) > 0)
SELECT L.address,
       CAST(coalesce(sum(f.fee_sat), 0) AS DOUBLE) / 1e8 AS transaction_fee,
       CAST(CASE WHEN count(CASE WHEN L.side = 'in' THEN 1 END) > 0
                 THEN coalesce(sum(CASE WHEN L.side = 'in' THEN f.fee_sat END), 0) END AS DOUBLE) / 1e8 AS transaction_fee_sender,
       CAST(CASE WHEN count(CASE WHEN L.side = 'out' THEN 1 END) > 0
                 THEN coalesce(sum(CASE WHEN L.side = 'out' THEN f.fee_sat END), 0) END AS DOUBLE) / 1e8 AS transaction_fee_receiver
FROM L LEFT JOIN fee f ON L.txid = f.txid
WHERE L.address IS NOT NULL
GROUP BY L.address
