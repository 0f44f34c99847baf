WITH {illicit_list}
SELECT address FROM crawl
