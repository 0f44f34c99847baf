WITH {period_ledger}, {illicit_list}, {selected_addresses},
paid AS (
  SELECT txid, indexOut, period FROM outs
  WHERE period IN (0, 1) AND address IN (SELECT address FROM sel))
SELECT txid FROM paid WHERE period = 1
UNION
SELECT i.txid
FROM tx_in i
JOIN txp p ON i.txid = p.txid AND p.period = 1
JOIN paid o ON o.txid = i.hashPrevOut AND o.indexOut = i.indexPrevOut
