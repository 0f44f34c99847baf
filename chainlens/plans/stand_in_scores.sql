-- Shared CTEs (after period_ledger and illicit_list): target per address and its stand-in score.
tgt AS (
  SELECT DISTINCT address, CASE WHEN address IN (SELECT address FROM illicit) THEN 1 ELSE 0 END AS y
  FROM L WHERE address IS NOT NULL),
sc AS (
  SELECT address, y,
         (CAST(('0x' || substr(md5(address || '|p'), 1, 8)) AS BIGINT) % 1000) / 1000.0 AS p
  FROM tgt)
