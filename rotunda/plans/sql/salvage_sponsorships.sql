-- uses: parsed_sponsorships
SELECT state, session, batch_id, bill_position, sponsor_position, bill_number, ocd_bill_id,
       ocd_person_id, sponsor_name, party, role, district, is_primary, reject_reason
FROM parsed_sponsorships
WHERE is_newest_success
