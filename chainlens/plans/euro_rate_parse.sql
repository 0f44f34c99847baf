SELECT CAST(strptime(datum, '%d.%m.%Y') AS DATE) AS day,
       max(CAST(replace(replace(schlusskurs, '.', ''), ',', '.') AS DOUBLE)) AS close
FROM euro_rates
GROUP BY 1
