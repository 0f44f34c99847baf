-- Shared CTEs: parsed crawl lists and the union of the three illicit sources.
crawl AS (
  SELECT DISTINCT trim(piece, ' ') AS address
  FROM (SELECT unnest(string_split(regexp_replace(txt, '["''\[\]]', '', 'g'), ',')) AS piece
        FROM (SELECT address_inc AS txt FROM crawl_lists
              UNION ALL SELECT address_out FROM crawl_lists) s
        WHERE txt IS NOT NULL) q
  WHERE trim(piece, ' ') <> ''),
illicit AS (
  SELECT account AS address FROM labelled_accounts WHERE label = 2
  UNION SELECT address FROM crawl
  UNION SELECT id FROM sanctions)
