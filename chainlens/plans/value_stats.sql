WITH {period_ledger},
x AS (SELECT side, address, CAST(sat AS DOUBLE) / 1e8 AS v FROM L WHERE address IS NOT NULL)
SELECT address,
       min(v) AS min_transaction_value,
       min(CASE WHEN side = 'in' THEN v END) AS min_transaction_value_sender,
       min(CASE WHEN side = 'out' THEN v END) AS min_transaction_value_receiver,
       max(v) AS max_transaction_value,
       max(CASE WHEN side = 'in' THEN v END) AS max_transaction_value_sender,
       max(CASE WHEN side = 'out' THEN v END) AS max_transaction_value_receiver,
       stddev_samp(v) AS std_transaction_value,
       stddev_samp(CASE WHEN side = 'in' THEN v END) AS std_transaction_value_sender,
       stddev_samp(CASE WHEN side = 'out' THEN v END) AS std_transaction_value_receiver
FROM x GROUP BY address
