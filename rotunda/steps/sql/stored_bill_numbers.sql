-- uses: stg_passed_bills
SELECT state, session, bill_number FROM stg_passed_bills
