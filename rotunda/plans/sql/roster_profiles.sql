-- uses: src_legislators
SELECT state, session, name, current_party, current_district AS district, current_chamber AS chamber,
       gender, email, birth_date, image, district_address, district_voice
FROM src_legislators
