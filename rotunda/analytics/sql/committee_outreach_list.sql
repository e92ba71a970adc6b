-- uses: climate_scorecard, current_members
WITH lists AS (
    SELECT state, session, member_name AS name,
           list(DISTINCT committee_name ORDER BY committee_name) AS climate_committees
    FROM committee_seats SEMI JOIN committee_allowlist USING (chamber, committee_name)
    GROUP BY ALL
)
SELECT state, session, ocd_person_id, name, current_party AS party, email, district_voice,
       scored_votes, score, climate_committees
FROM climate_scorecard
JOIN current_members USING (state, session, ocd_person_id)
JOIN lists USING (state, session, name)
WHERE score BETWEEN 0.25 AND 0.75
