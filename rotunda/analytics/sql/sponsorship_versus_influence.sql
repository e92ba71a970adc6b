-- uses: climate_sponsorships
WITH mentions AS (
    SELECT state, session, sponsor_name AS name, true AS sponsors
    FROM climate_sponsorships WHERE is_passed
    UNION ALL
    SELECT state, session, member_name, false
    FROM committee_seats SEMI JOIN committee_allowlist USING (chamber, committee_name)
)
SELECT state, session, name, count(*) FILTER (sponsors) AS climate_bills_passed,
       count(*) FILTER (NOT sponsors) AS climate_influence_score,
       CASE WHEN bool_and(sponsors) THEN 'sponsor_only' WHEN bool_or(sponsors) THEN 'both'
            ELSE 'seat_only' END AS standing
FROM mentions
WHERE name IS NOT NULL
GROUP BY state, session, name
