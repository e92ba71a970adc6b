-- uses: report_influence, map_urls
SELECT state, session, member_name, climate_influence_score,
       coalesce(climate_committees, ['No committees listed']) AS climate_committees,
       coalesce(nullif(COLUMNS('^(party|district.*|chamber|gender|email|birth_date)$'), ''), 'N/A') AS '\0',
       image, coalesce(image <> '', false) AS has_image,
       'mailto:' || nullif(r.email, '') AS email_url, map_url
FROM report_influence r LEFT JOIN map_urls ON address = r.district_address
