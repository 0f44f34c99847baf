WITH {period_ledger}, {illicit_list}, {selected_addresses}
SELECT address FROM used
