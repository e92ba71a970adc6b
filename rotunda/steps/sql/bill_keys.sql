-- uses: src_bills
SELECT state, session, bill_id, number, replace(number, ' ', '') AS bill_key FROM src_bills
