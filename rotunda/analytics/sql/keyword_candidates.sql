-- uses: current_bills
WITH terms AS (
    SELECT DISTINCT version_id, is_climate, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS term
    FROM current_bills
),
rated AS (
    SELECT term, count(*) FILTER (is_climate) AS climate_bills,
           count(*) FILTER (NOT is_climate) AS other_bills,
           (climate_bills + 1) / (other_bills + 1) AS ratio
    FROM terms
    WHERE length(term) >= 4 AND NOT regexp_matches(term,
        'climate|environment|emission|energy|pollution|greenhouse|decarbonization|sustainability')
    GROUP BY term
    HAVING climate_bills >= 5
)
SELECT term, row_number() OVER (ORDER BY ratio DESC, term)::INT AS position, * EXCLUDE (term)
FROM rated
QUALIFY position <= 100
