-- uses: current_members, climate_sponsors
WITH parties AS (
    SELECT state, session, current_chamber AS chamber, current_party AS party,
           count(DISTINCT ocd_person_id) AS members,
           count(DISTINCT s.ocd_person_id) AS active_members, count(bill_key) AS climate_sponsorships
    FROM current_members LEFT JOIN climate_sponsors s USING (state, session, ocd_person_id)
    GROUP BY ALL
)
SELECT *, members / sum(members) OVER house AS seat_share,
       climate_sponsorships / nullif(sum(climate_sponsorships) OVER house, 0) AS sponsorship_share
FROM parties
WINDOW house AS (PARTITION BY state, session, chamber)
