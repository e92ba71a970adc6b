-- uses: batched_bills, stg_passed_bills
SELECT * EXCLUDE (sponsorships)
FROM batched_bills b
SEMI JOIN stg_passed_bills p
    ON p.state = b.state AND p.session = b.session
   AND replace(p.bill_number, ' ', '') = replace(b.bill_number, ' ', '')
