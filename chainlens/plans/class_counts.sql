WITH {period_ledger}, {illicit_list},
tgt AS (
  SELECT DISTINCT address, CASE WHEN address IN (SELECT address FROM illicit) THEN 1 ELSE 0 END AS illicit
  FROM L WHERE address IS NOT NULL),
c AS (SELECT CAST(illicit AS INTEGER) AS illicit, CAST(count(*) AS BIGINT) AS n FROM tgt GROUP BY 1)
SELECT illicit, n, n / CAST(sum(n) OVER () AS DOUBLE) AS share FROM c
