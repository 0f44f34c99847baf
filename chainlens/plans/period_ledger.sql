-- Shared CTEs: the ledger of period 1 (inputs resolved against outputs of periods 0 and 1).
blk AS (
  SELECT block_hash, any_value(nTime) AS t FROM blocks GROUP BY block_hash),
txp AS (
  SELECT x.txid, b.t,
         CASE year(make_timestamp(b.t * 1000000)) WHEN 2020 THEN 1 WHEN 2021 THEN 2 END AS period
  FROM (SELECT txid, any_value(hashBlock) AS hashBlock FROM txs GROUP BY txid) x
  LEFT JOIN blk b ON x.hashBlock = b.block_hash),
coinbase AS (
  SELECT DISTINCT txid FROM tx_in WHERE hashPrevOut = repeat('0', 64)),
outs AS (
  SELECT DISTINCT o.txid, o.indexOut, abs(o.value) AS sat, o.address, p.t, p.period
  FROM tx_out o JOIN txp p ON o.txid = p.txid),
e_out AS (
  SELECT txid, indexOut, sat, address, t FROM outs
  WHERE period = 1 AND txid NOT IN (SELECT txid FROM coinbase)),
ins AS (
  SELECT DISTINCT i.txid, i.hashPrevOut, i.indexPrevOut, p.t
  FROM tx_in i JOIN txp p ON i.txid = p.txid
  WHERE p.period = 1 AND i.txid NOT IN (SELECT txid FROM coinbase)),
e_in AS (
  SELECT i.txid, i.hashPrevOut, i.indexPrevOut, o.sat, o.address, i.t
  FROM ins i LEFT JOIN outs o
    ON o.txid = i.hashPrevOut AND o.indexOut = i.indexPrevOut AND o.period IN (0, 1)),
L AS (
  SELECT 'in' AS side, txid, address, sat, t FROM e_in
  UNION ALL
  SELECT 'out' AS side, txid, address, sat, t FROM e_out)
