WITH {period_ledger},
rates AS (
  SELECT CAST(strptime(datum, '%d.%m.%Y') AS DATE) AS day,
         max(CAST(replace(replace(schlusskurs, '.', ''), ',', '.') AS DOUBLE)) AS close
  FROM euro_rates GROUP BY 1),
x AS (
  SELECT L.side, L.address, CAST(L.sat AS DOUBLE) / 1e8 * r.close AS eur
  FROM L LEFT JOIN rates r ON r.day = CAST(make_timestamp(L.t * 1000000) AS DATE)
  WHERE L.address IS NOT NULL)
SELECT address,
       CAST(coalesce(sum(eur), 0) AS DOUBLE) AS transaction_volume_euro,
       CAST(CASE WHEN count(CASE WHEN side = 'in' THEN 1 END) > 0
                 THEN coalesce(sum(CASE WHEN side = 'in' THEN eur END), 0) END AS DOUBLE) AS transaction_volume_sender_euro,
       CAST(CASE WHEN count(CASE WHEN side = 'out' THEN 1 END) > 0
                 THEN coalesce(sum(CASE WHEN side = 'out' THEN eur END), 0) END AS DOUBLE) AS transaction_volume_receiver_euro
FROM x GROUP BY address
