-- uses: stg_passed_bills, parsed_searches
SELECT b.state, b.session, bill_number, response_id, fetched_at, http_status
FROM stg_passed_bills b
JOIN parsed_searches s ON s.state = b.state AND s.session = b.session AND search_text = bill_number
WHERE is_newest
