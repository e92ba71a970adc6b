-- uses: batched_sponsorships, passed_bills_in_batches, sponsor_counts
WITH whole AS (
    SELECT state, session, sponsor_name, party, count(*) AS bills
    FROM batched_sponsorships
    SEMI JOIN passed_bills_in_batches USING (state, session, batch_id, bill_position)
    WHERE reject_reason IS NULL
    GROUP BY ALL
)
SELECT w.* EXCLUDE (bills), coalesce(climate_bills_passed, 0) AS counted_bills,
       bills - counted_bills AS lost_bills
FROM whole w
LEFT JOIN sponsor_counts c
    ON c.state = w.state AND c.session = w.session
   AND c.sponsor_name IS NOT DISTINCT FROM w.sponsor_name AND c.party IS NOT DISTINCT FROM w.party
WHERE lost_bills > 0
