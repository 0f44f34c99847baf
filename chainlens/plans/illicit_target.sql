WITH {period_ledger}, {illicit_list}
SELECT DISTINCT address,
       CAST(CASE WHEN address IN (SELECT address FROM illicit) THEN 1 ELSE 0 END AS INTEGER) AS illicit
FROM L WHERE address IS NOT NULL
