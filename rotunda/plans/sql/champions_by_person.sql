-- uses: batched_sponsorships, passed_bills_in_batches, src_legislators
WITH counts AS (
    SELECT state, session, ocd_person_id, min(sponsor_name) AS signed_as,
           count(DISTINCT replace(bill_number, ' ', '')) AS climate_bills_passed
    FROM batched_sponsorships
    SEMI JOIN passed_bills_in_batches USING (state, session, batch_id, bill_position)
    WHERE ocd_person_id IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT DISTINCT ON (state, session, id)
           state, session, id AS ocd_person_id, name, current_party AS party,
           current_district AS district, current_chamber AS chamber, gender, email, birth_date,
           image, district_address, district_voice
    FROM src_legislators
    ORDER BY ALL DESC NULLS LAST
)
SELECT state, session,
       row_number() OVER (
           PARTITION BY state, session ORDER BY climate_bills_passed DESC, ocd_person_id
       )::INT AS position,
       ocd_person_id, coalesce(name, signed_as) AS sponsor_name, party, climate_bills_passed,
       district, chamber, gender, email, birth_date, image, district_address, district_voice
FROM counts LEFT JOIN members USING (state, session, ocd_person_id)
QUALIFY position <= 10
