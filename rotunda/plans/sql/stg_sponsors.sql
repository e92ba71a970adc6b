-- uses: parsed_sponsorships, passed_bills_in_batches
SELECT state, session, bill_number, ocd_bill_id, ocd_person_id, sponsor_name, party, role, district,
       is_primary
FROM parsed_sponsorships
SEMI JOIN passed_bills_in_batches USING (state, session, batch_id, bill_position)
WHERE is_newest
QUALIFY count(reject_reason) OVER (
    PARTITION BY state, session, batch_id ORDER BY bill_position, sponsor_position) = 0
