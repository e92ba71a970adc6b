-- uses: keyed_sponsorships, current_bills
SELECT s.*, is_passed
FROM keyed_sponsorships s JOIN current_bills USING (state, session, bill_key)
WHERE is_climate
