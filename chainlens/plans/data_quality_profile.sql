SELECT 'blocks' AS table_name, 'block_hash' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("block_hash") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'blocks' AS table_name, 'height' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("height") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'blocks' AS table_name, 'version' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("version") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'blocks' AS table_name, 'blocksize' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("blocksize") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'blocks' AS table_name, 'hashPrev' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("hashPrev") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'blocks' AS table_name, 'hashMerkleRoot' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("hashMerkleRoot") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'blocks' AS table_name, 'nTime' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("nTime") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'blocks' AS table_name, 'nBits' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("nBits") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'blocks' AS table_name, 'nNonce' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("nNonce") AS BIGINT) AS n_null FROM blocks
UNION ALL
SELECT 'txs' AS table_name, 'txid' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("txid") AS BIGINT) AS n_null FROM txs
UNION ALL
SELECT 'txs' AS table_name, 'hashBlock' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("hashBlock") AS BIGINT) AS n_null FROM txs
UNION ALL
SELECT 'txs' AS table_name, 'version' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("version") AS BIGINT) AS n_null FROM txs
UNION ALL
SELECT 'txs' AS table_name, 'lockTime' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("lockTime") AS BIGINT) AS n_null FROM txs
UNION ALL
SELECT 'tx_in' AS table_name, 'txid' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("txid") AS BIGINT) AS n_null FROM tx_in
UNION ALL
SELECT 'tx_in' AS table_name, 'hashPrevOut' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("hashPrevOut") AS BIGINT) AS n_null FROM tx_in
UNION ALL
SELECT 'tx_in' AS table_name, 'indexPrevOut' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("indexPrevOut") AS BIGINT) AS n_null FROM tx_in
UNION ALL
SELECT 'tx_in' AS table_name, 'scriptSig' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("scriptSig") AS BIGINT) AS n_null FROM tx_in
UNION ALL
SELECT 'tx_in' AS table_name, 'sequence' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("sequence") AS BIGINT) AS n_null FROM tx_in
UNION ALL
SELECT 'tx_out' AS table_name, 'txid' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("txid") AS BIGINT) AS n_null FROM tx_out
UNION ALL
SELECT 'tx_out' AS table_name, 'indexOut' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("indexOut") AS BIGINT) AS n_null FROM tx_out
UNION ALL
SELECT 'tx_out' AS table_name, 'value' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("value") AS BIGINT) AS n_null FROM tx_out
UNION ALL
SELECT 'tx_out' AS table_name, 'scriptPubKey' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("scriptPubKey") AS BIGINT) AS n_null FROM tx_out
UNION ALL
SELECT 'tx_out' AS table_name, 'address' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("address") AS BIGINT) AS n_null FROM tx_out
UNION ALL
SELECT 'labelled_accounts' AS table_name, 'account' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("account") AS BIGINT) AS n_null FROM labelled_accounts
UNION ALL
SELECT 'labelled_accounts' AS table_name, 'label' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("label") AS BIGINT) AS n_null FROM labelled_accounts
UNION ALL
SELECT 'crawl_lists' AS table_name, 'address_inc' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("address_inc") AS BIGINT) AS n_null FROM crawl_lists
UNION ALL
SELECT 'crawl_lists' AS table_name, 'address_out' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("address_out") AS BIGINT) AS n_null FROM crawl_lists
UNION ALL
SELECT 'sanctions' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("id") AS BIGINT) AS n_null FROM sanctions
UNION ALL
SELECT 'euro_rates' AS table_name, 'datum' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("datum") AS BIGINT) AS n_null FROM euro_rates
UNION ALL
SELECT 'euro_rates' AS table_name, 'schlusskurs' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("schlusskurs") AS BIGINT) AS n_null FROM euro_rates
UNION ALL
SELECT 'euro_rates' AS table_name, 'eroeffnung' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("eroeffnung") AS BIGINT) AS n_null FROM euro_rates
UNION ALL
SELECT 'euro_rates' AS table_name, 'hoch' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("hoch") AS BIGINT) AS n_null FROM euro_rates
UNION ALL
SELECT 'euro_rates' AS table_name, 'tief' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("tief") AS BIGINT) AS n_null FROM euro_rates
UNION ALL
SELECT 'euro_rates' AS table_name, 'vol' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("vol") AS BIGINT) AS n_null FROM euro_rates
UNION ALL
SELECT 'euro_rates' AS table_name, 'aenderung' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("aenderung") AS BIGINT) AS n_null FROM euro_rates
UNION ALL
SELECT 'markets' AS table_name, 'datum' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("datum") AS BIGINT) AS n_null FROM markets
UNION ALL
SELECT 'markets' AS table_name, 'anzahl' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count("anzahl") AS BIGINT) AS n_null FROM markets
