-- uses: parsed_batch_bills
SELECT state, session, batch_id, bill_position, bill_number, ocd_bill_id,
       len(sponsors)::INT AS sponsorships
FROM parsed_batch_bills
WHERE is_newest
