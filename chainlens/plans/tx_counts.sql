WITH {period_ledger}
SELECT address,
       CAST(count(DISTINCT txid) AS BIGINT) AS count_transactions,
       CAST(nullif(count(DISTINCT CASE WHEN side = 'in' THEN txid END), 0) AS BIGINT) AS count_transactions_sender,
       CAST(nullif(count(DISTINCT CASE WHEN side = 'out' THEN txid END), 0) AS BIGINT) AS count_transactions_receiver
FROM L WHERE address IS NOT NULL
GROUP BY address
