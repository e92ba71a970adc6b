-- uses: src_bills
SELECT * FROM src_bills
WHERE regexp_matches(concat(title, '|', description),
    'climate|environment|emission|energy|pollution|greenhouse|decarbonization|sustainability')
