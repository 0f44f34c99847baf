WITH {period_ledger}
SELECT address,
       CAST(((CASE WHEN max(t) % 86400 = 0 THEN max(t) ELSE max(t) - max(t) % 86400 + 86400 END)
             - (min(t) - min(t) % 86400)) / 60.0 AS DOUBLE) AS lifetime
FROM L WHERE address IS NOT NULL
GROUP BY address
