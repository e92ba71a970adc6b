-- uses: roster_records, map_urls
SELECT state, session, name, 'mailto:' || email AS email_url, map_url
FROM roster_records LEFT JOIN map_urls ON address = district_address
