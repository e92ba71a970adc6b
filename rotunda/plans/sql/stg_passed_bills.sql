-- uses: bills_on_topic
SELECT state, session, number AS bill_number, title, status, last_action, last_action_date
FROM bills_on_topic
WHERE status = 4
