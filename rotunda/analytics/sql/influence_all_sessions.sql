WITH held AS (
    SELECT state, session, member_name, committee_name, count(*) AS seats
    FROM committee_seats SEMI JOIN committee_allowlist USING (chamber, committee_name)
    GROUP BY ALL
),
scores AS (
    SELECT state, session, member_name, sum(seats)::BIGINT AS climate_influence_score,
           list(committee_name ORDER BY committee_name) FILTER (member_name IS NOT NULL)
               AS climate_committees,
           list(seats ORDER BY committee_name) FILTER (member_name IS NOT NULL) AS seats_per_committee
    FROM held
    GROUP BY state, session, member_name
)
SELECT s.*, current_party AS party, current_district AS district, current_chamber AS chamber,
       gender, email, birth_date, image, district_address, district_voice
FROM scores s
LEFT JOIN legislators l ON l.state = s.state AND l.session = s.session AND name = member_name
