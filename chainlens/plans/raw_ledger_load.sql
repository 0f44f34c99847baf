WITH {period_ledger},
bp AS (
  SELECT block_hash,
         CASE year(make_timestamp(t * 1000000)) WHEN 2020 THEN 1 WHEN 2021 THEN 2 END AS period
  FROM blk)
SELECT 'blocks' AS table_name, CAST(bp.period AS INTEGER) AS period, CAST(count(*) AS BIGINT) AS n_rows
FROM blocks b LEFT JOIN bp ON b.block_hash = bp.block_hash GROUP BY 2
UNION ALL
SELECT 'txs', CAST(bp.period AS INTEGER), CAST(count(*) AS BIGINT)
FROM txs x LEFT JOIN bp ON x.hashBlock = bp.block_hash GROUP BY 2
UNION ALL
SELECT 'tx_in', CAST(p.period AS INTEGER), CAST(count(*) AS BIGINT)
FROM tx_in i LEFT JOIN txp p ON i.txid = p.txid GROUP BY 2
UNION ALL
SELECT 'tx_out', CAST(p.period AS INTEGER), CAST(count(*) AS BIGINT)
FROM tx_out o LEFT JOIN txp p ON o.txid = p.txid GROUP BY 2
