WITH {period_ledger},
s AS (SELECT DISTINCT address, txid FROM L WHERE side = 'in' AND address IS NOT NULL),
r AS (SELECT DISTINCT address, txid FROM L WHERE side = 'out' AND address IS NOT NULL)
SELECT s.address, CAST(count(r.txid) AS BIGINT) AS count_transactions_s_equal_r
FROM s LEFT JOIN r ON s.address = r.address AND s.txid = r.txid
GROUP BY s.address
