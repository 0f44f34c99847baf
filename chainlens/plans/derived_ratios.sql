WITH {period_ledger},
fee AS (
  SELECT txid,
         CASE WHEN count(CASE WHEN side = 'out' THEN 1 END) > 0
              THEN coalesce(sum(CASE WHEN side = 'in' THEN sat END), 0)
                   - coalesce(sum(CASE WHEN side = 'out' THEN sat END), 0) END AS fee_sat
  FROM L GROUP BY txid HAVING count(CASE WHEN side = 'in' THEN 1 END) > 0),
a AS (
  SELECT L.address,
         count(DISTINCT L.txid) AS c,
         nullif(count(DISTINCT CASE WHEN L.side = 'in' THEN L.txid END), 0) AS c_s,
         nullif(count(DISTINCT CASE WHEN L.side = 'out' THEN L.txid END), 0) AS c_r,
         ((CASE WHEN max(L.t) % 86400 = 0 THEN max(L.t) ELSE max(L.t) - max(L.t) % 86400 + 86400 END)
          - (min(L.t) - min(L.t) % 86400)) / 60.0 AS life,
         CAST(coalesce(sum(f.fee_sat), 0) AS DOUBLE) / 1e8 AS fee_all,
         CAST(CASE WHEN count(CASE WHEN L.side = 'in' THEN 1 END) > 0
                   THEN coalesce(sum(CASE WHEN L.side = 'in' THEN f.fee_sat END), 0) END AS DOUBLE) / 1e8 AS fee_s,
         CAST(CASE WHEN count(CASE WHEN L.side = 'out' THEN 1 END) > 0
                   THEN coalesce(sum(CASE WHEN L.side = 'out' THEN f.fee_sat END), 0) END AS DOUBLE) / 1e8 AS fee_r,
         CAST(sum(L.sat) AS DOUBLE) / 1e8 AS vol,
         CAST(sum(CASE WHEN L.side = 'in' THEN L.sat END) AS DOUBLE) / 1e8 AS vol_s,
         CAST(sum(CASE WHEN L.side = 'out' THEN L.sat END) AS DOUBLE) / 1e8 AS vol_r
  FROM L LEFT JOIN fee f ON L.txid = f.txid
  WHERE L.address IS NOT NULL GROUP BY L.address),
s AS (SELECT DISTINCT address, txid FROM L WHERE side = 'in' AND address IS NOT NULL),
r AS (SELECT DISTINCT address, txid FROM L WHERE side = 'out' AND address IS NOT NULL),
se AS (
  SELECT s.address, count(r.txid) AS c_se
  FROM s LEFT JOIN r ON s.address = r.address AND s.txid = r.txid GROUP BY s.address)
SELECT a.address,
       CAST(c AS DOUBLE) / nullif(life, 0) AS mean_transactions,
       CAST(c_s AS DOUBLE) / nullif(life, 0) AS mean_transactions_sender,
       CAST(c_r AS DOUBLE) / nullif(life, 0) AS mean_transactions_receiver,
       CAST(se.c_se AS DOUBLE) / nullif(life, 0) AS mean_transactions_s_equal_r,
       fee_all / nullif(c, 0) AS mean_transactions_fee,
       fee_s / nullif(c_s, 0) AS mean_transactions_fee_sender,
       fee_r / nullif(c_r, 0) AS mean_transactions_fee_receiver,
       vol / nullif(c, 0) AS mean_transactions_volume,
       vol_s / nullif(c_s, 0) AS mean_transactions_volume_sender,
       vol_r / nullif(c_r, 0) AS mean_transactions_volume_receiver
FROM a LEFT JOIN se ON a.address = se.address
