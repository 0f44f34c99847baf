WITH {period_ledger}
SELECT address,
       CAST(sum(sat) AS DOUBLE) / 1e8 AS transaction_volume_btc,
       CAST(sum(CASE WHEN side = 'in' THEN sat END) AS DOUBLE) / 1e8 AS transaction_volume_sender_btc,
       CAST(sum(CASE WHEN side = 'out' THEN sat END) AS DOUBLE) / 1e8 AS transaction_volume_receiver_btc
FROM L WHERE address IS NOT NULL
GROUP BY address
