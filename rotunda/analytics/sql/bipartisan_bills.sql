-- uses: current_bills, climate_sponsorships
WITH people AS (
    SELECT state, session, bill_key, ocd_person_id,
           last(party ORDER BY seen_at, sponsorship_id) FILTER (party IS NOT NULL) AS party
    FROM climate_sponsorships WHERE ocd_person_id IS NOT NULL
    GROUP BY state, session, bill_key, ocd_person_id
),
sized AS (
    SELECT *, count(party) OVER (PARTITION BY state, session, bill_key, party) AS strength FROM people
)
SELECT state, session, bill_key, count(ocd_person_id) AS sponsors, count(DISTINCT party) AS parties,
       first(party ORDER BY strength DESC, party) AS leading_party,
       max(strength) / nullif(count(party), 0) AS leading_share, parties > 1 AS is_bipartisan, is_passed
FROM current_bills LEFT JOIN sized USING (state, session, bill_key)
WHERE is_climate
GROUP BY state, session, bill_key, is_passed
