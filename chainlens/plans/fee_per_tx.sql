WITH {period_ledger}
SELECT txid,
       CAST(CASE WHEN count(CASE WHEN side = 'out' THEN 1 END) > 0
                 THEN coalesce(sum(CASE WHEN side = 'in' THEN sat END), 0)
                      - coalesce(sum(CASE WHEN side = 'out' THEN sat END), 0) END AS DOUBLE) / 1e8 AS fee
FROM L
GROUP BY txid
HAVING count(CASE WHEN side = 'in' THEN 1 END) > 0
