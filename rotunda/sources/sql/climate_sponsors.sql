-- One row per climate bill and identified sponsor.
-- uses: climate_sponsorships
SELECT state, session, bill_key, ocd_person_id, is_passed,
       coalesce(bool_or(is_primary), false) AS is_primary
FROM climate_sponsorships
WHERE ocd_person_id IS NOT NULL
GROUP BY ALL
