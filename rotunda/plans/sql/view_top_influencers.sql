-- uses: report_influence
SELECT row_number() OVER ()::INT AS position, * EXCLUDE (sort_key)
FROM (
    SELECT -climate_influence_score AS sort_key, * FROM report_influence
    ORDER BY ALL NULLS FIRST LIMIT 10
)
