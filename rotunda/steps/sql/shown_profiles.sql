-- uses: roster_records
SELECT state, session, name,
       coalesce(COLUMNS('^(current_party|current_district|gender|email|birth_date)$'), 'N/A') AS '\0'
FROM roster_records
