WITH {period_ledger}, {illicit_list}, {selected_addresses},
m AS (SELECT txid, address, count(*) AS m FROM L WHERE address IS NOT NULL GROUP BY txid, address)
SELECT a.address, b.address AS neighbour, CAST(sum(a.m * b.m) AS BIGINT) AS n
FROM m a JOIN m b ON a.txid = b.txid AND a.address <> b.address
WHERE a.address IN (SELECT address FROM sel)
GROUP BY a.address, b.address
