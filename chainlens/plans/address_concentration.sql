WITH {period_ledger},
d AS (SELECT DISTINCT txid, side, address FROM L),
pa AS (
  SELECT a.address, a.side AS a_side, b.side AS b_side, b.address AS b, a.txid
  FROM d a JOIN d b ON a.txid = b.txid
  WHERE a.address IS NOT NULL),
k AS (
  SELECT address,
         CAST(count(DISTINCT b) + max(CASE WHEN b IS NULL THEN 1 ELSE 0 END) AS DOUBLE) AS a0,
         CAST(nullif(count(DISTINCT CASE WHEN a_side = 'in' AND b_side = 'in' THEN b END)
                     + max(CASE WHEN a_side = 'in' AND b_side = 'in' AND b IS NULL THEN 1 ELSE 0 END), 0) AS DOUBLE) AS a1,
         CAST(nullif(count(DISTINCT CASE WHEN a_side = 'out' AND b_side = 'out' THEN b END)
                     + max(CASE WHEN a_side = 'out' AND b_side = 'out' AND b IS NULL THEN 1 ELSE 0 END), 0) AS DOUBLE) AS a2,
         CAST(count(DISTINCT txid) AS DOUBLE) AS t0,
         CAST(nullif(count(DISTINCT CASE WHEN a_side = 'in' THEN txid END), 0) AS DOUBLE) AS t1,
         CAST(nullif(count(DISTINCT CASE WHEN a_side = 'out' THEN txid END), 0) AS DOUBLE) AS t2
  FROM pa GROUP BY address)
SELECT address,
       CASE WHEN a0 IS NULL OR t0 IS NULL THEN NULL WHEN t0 <= 1 THEN 1.0
            ELSE 1 - (a0 / t0 - 1 / t0) / (1 - 1 / t0) END AS concentration_addresses,
       CASE WHEN a1 IS NULL OR t1 IS NULL THEN NULL WHEN t1 <= 1 THEN 1.0
            ELSE 1 - (a1 / t1 - 1 / t1) / (1 - 1 / t1) END AS concentration_addresses_sender,
       CASE WHEN a2 IS NULL OR t2 IS NULL THEN NULL WHEN t2 <= 1 THEN 1.0
            ELSE 1 - (a2 / t2 - 1 / t2) / (1 - 1 / t2) END AS concentration_addresses_receiver
FROM k
