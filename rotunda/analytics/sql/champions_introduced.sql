-- uses: climate_sponsors
SELECT state, session, ocd_person_id,
       rank() OVER (PARTITION BY state, session ORDER BY count(*) DESC)::INT AS sponsor_rank,
       count(*) AS climate_bills, count(*) FILTER (is_primary) AS primary_bills,
       count(*) FILTER (is_passed) AS passed_bills, passed_bills / climate_bills AS pass_rate
FROM climate_sponsors
GROUP BY state, session, ocd_person_id
QUALIFY sponsor_rank <= 10
