WITH {period_ledger},
n AS (
  SELECT txid,
         CAST(nullif(count(CASE WHEN side = 'in' THEN 1 END), 0) AS DOUBLE) AS in_n,
         CAST(nullif(count(CASE WHEN side = 'out' THEN 1 END), 0) AS DOUBLE) AS out_n
  FROM L GROUP BY txid),
x AS (
  SELECT L.address, n.in_n, n.out_n, n.in_n + n.out_n AS tot_n
  FROM L JOIN n ON L.txid = n.txid WHERE L.address IS NOT NULL)
SELECT address,
       avg(tot_n) AS mean_addresses_per_transaction,
       avg(in_n) AS mean_addresses_per_transaction_sender,
       avg(out_n) AS mean_addresses_per_transaction_receiver,
       min(tot_n) AS min_addresses_per_transaction,
       min(in_n) AS min_addresses_per_transaction_sender,
       min(out_n) AS min_addresses_per_transaction_receiver,
       max(tot_n) AS max_addresses_per_transaction,
       max(in_n) AS max_addresses_per_transaction_sender,
       max(out_n) AS max_addresses_per_transaction_receiver,
       stddev_samp(tot_n) AS std_addresses_per_transaction,
       stddev_samp(in_n) AS std_addresses_per_transaction_sender,
       stddev_samp(out_n) AS std_addresses_per_transaction_receiver
FROM x GROUP BY address
