WITH {illicit_list}
SELECT address FROM illicit
