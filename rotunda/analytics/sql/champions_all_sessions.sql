-- uses: climate_sponsorships
WITH leaders AS (
    SELECT state, session, sponsor_name, party, count(*) AS climate_bills_passed,
           row_number() OVER (
               PARTITION BY state, session
               ORDER BY count(*) DESC, sponsor_name NULLS FIRST, party NULLS FIRST)::INT AS position
    FROM climate_sponsorships
    WHERE is_passed
    GROUP BY state, session, sponsor_name, party
)
SELECT t.state, t.session, position, roster_row_id, sponsor_name, party, climate_bills_passed,
       current_district AS district, current_chamber AS chamber, gender, email, birth_date, image,
       district_address, district_voice
FROM leaders t
LEFT JOIN legislators l ON l.state = t.state AND l.session = t.session AND name = sponsor_name
WHERE position <= 10
