-- Shared CTEs (after period_ledger and illicit_list): illicit addresses in use, the
-- hash-drawn licit sample (fraction 0.0015, seed 190) and their union.
used AS (
  SELECT DISTINCT address FROM outs
  WHERE period = 1 AND address IN (SELECT address FROM illicit)),
sample AS (
  SELECT DISTINCT address FROM outs
  WHERE period = 1 AND address IS NOT NULL
    AND address NOT IN (SELECT address FROM illicit)
    AND CAST(('0x' || substr(md5(address || '|190'), 1, 8)) AS BIGINT) / 4294967296.0 < 0.0015),
sel AS (SELECT address FROM used UNION SELECT address FROM sample)
