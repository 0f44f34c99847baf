WITH {period_ledger},
life AS (
  SELECT address, min(t) - min(t) % 86400 AS first_t,
         CASE WHEN max(t) % 86400 = 0 THEN max(t) ELSE max(t) - max(t) % 86400 + 86400 END AS last_t
  FROM L WHERE address IS NOT NULL GROUP BY address)
SELECT l.address, CAST(round_even(avg(m.anzahl), 1) AS DOUBLE) AS darknet_markets
FROM life l
LEFT JOIN markets m
  ON datediff('day', DATE '1970-01-01', m.datum) * 86400 BETWEEN l.first_t AND l.last_t
GROUP BY l.address
