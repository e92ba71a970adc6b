-- uses: current_bills
SELECT CASE WHEN state IS NULL AND session IS NULL THEN 'all' WHEN state IS NULL THEN 'session'
            WHEN session IS NULL THEN 'state' ELSE 'state_session' END AS level,
       state, session, count(*) AS bills, count(*) FILTER (is_climate) AS climate_bills,
       count(*) FILTER (is_climate AND is_passed) AS passed_climate_bills,
       climate_bills / bills AS climate_share,
       passed_climate_bills / nullif(climate_bills, 0) AS climate_pass_rate
FROM current_bills
GROUP BY CUBE (state, session)
HAVING count(*) > 0
