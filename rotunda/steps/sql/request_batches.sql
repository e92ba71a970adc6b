-- uses: stg_passed_bills
SELECT *, (row_number() OVER (PARTITION BY state, session ORDER BY bill_key) - 1) // 5 AS batch_id
FROM (SELECT DISTINCT state, session, replace(bill_number, ' ', '') AS bill_key FROM stg_passed_bills)
WHERE bill_key IS NOT NULL
