-- uses: src_bills
SELECT state, session, bill_id, regexp_matches(COLUMNS('^(title|description)$'),
    'climate|environment|emission|energy|pollution|greenhouse|decarbonization|sustainability') AS 'in_\0'
FROM src_bills
