WITH {period_ledger},
d AS (SELECT DISTINCT txid, side, address FROM L),
pa AS (
  SELECT a.address, a.side AS a_side, b.side AS b_side, b.address AS b
  FROM d a JOIN d b ON a.txid = b.txid
  WHERE a.address IS NOT NULL)
SELECT address,
       CAST(count(DISTINCT b) + max(CASE WHEN b IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS count_addresses,
       CAST(nullif(count(DISTINCT CASE WHEN a_side = 'in' AND b_side = 'in' THEN b END)
                   + max(CASE WHEN a_side = 'in' AND b_side = 'in' AND b IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS count_addresses_sender,
       CAST(nullif(count(DISTINCT CASE WHEN a_side = 'out' AND b_side = 'out' THEN b END)
                   + max(CASE WHEN a_side = 'out' AND b_side = 'out' AND b IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS count_addresses_receiver
FROM pa GROUP BY address
