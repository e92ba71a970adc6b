-- uses: report_champions
SELECT row_number() OVER ()::INT AS position, * EXCLUDE (sort_key)
FROM (
    SELECT -climate_bills_passed AS sort_key, * FROM report_champions ORDER BY ALL NULLS FIRST LIMIT 500
)
