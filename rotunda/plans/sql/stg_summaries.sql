-- uses: stg_passed_bills, first_hits
SELECT b.state, b.session, bill_number, ai_summary
FROM stg_passed_bills b
JOIN first_hits h ON h.state = b.state AND h.session = b.session AND search_text = bill_number
