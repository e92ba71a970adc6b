-- uses: report_influence, map_urls
WITH top_ten AS (
    SELECT * FROM report_influence
    QUALIFY row_number() OVER (
        PARTITION BY state, session
        ORDER BY climate_influence_score DESC, member_name NULLS FIRST, party NULLS FIRST,
                 district NULLS FIRST, chamber NULLS FIRST, gender NULLS FIRST, email NULLS FIRST,
                 birth_date NULLS FIRST, image NULLS FIRST, district_address NULLS FIRST,
                 district_voice NULLS FIRST) <= 10
)
SELECT state, session, member_name, climate_influence_score,
       coalesce(climate_committees, ['No committees listed']) AS climate_committees,
       coalesce(COLUMNS('^(party|district.*|chamber|gender|email|birth_date)$'), 'N/A') AS '\0',
       image, image IS NOT NULL AS has_image, 'mailto:' || t.email AS email_url, map_url
FROM top_ten t LEFT JOIN map_urls ON address = t.district_address
