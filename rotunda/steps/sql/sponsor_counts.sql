-- uses: stg_sponsors
SELECT state, session, sponsor_name, party, count(*) AS climate_bills_passed
FROM stg_sponsors
GROUP BY ALL
