-- uses: src_bills
SELECT state, session, number AS bill_number, title, status, last_action, last_action_date
FROM src_bills
