SELECT DISTINCT txid FROM tx_in WHERE hashPrevOut = repeat('0', 64)
