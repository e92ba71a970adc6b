-- uses: sponsor_counts
SELECT *, row_number() OVER (
    PARTITION BY state, session
    ORDER BY climate_bills_passed DESC, sponsor_name NULLS FIRST, party NULLS FIRST)::INT AS position
FROM sponsor_counts
QUALIFY position <= 10
