SELECT DISTINCT *, replace(bill_number, ' ', '') AS bill_key FROM sponsorships
