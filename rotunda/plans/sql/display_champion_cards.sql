-- uses: report_champions, map_urls
SELECT state, session, sponsor_name, climate_bills_passed,
       coalesce(nullif(COLUMNS('^(party|district.*|chamber|gender|email|birth_date)$'), ''), 'N/A') AS '\0',
       image, coalesce(image <> '', false) AS has_image,
       'mailto:' || nullif(r.email, '') AS email_url, map_url
FROM report_champions r LEFT JOIN map_urls ON address = r.district_address
