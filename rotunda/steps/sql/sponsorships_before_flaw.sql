-- uses: batched_sponsorships
SELECT * EXCLUDE (reject_reason)
FROM batched_sponsorships
QUALIFY count(reject_reason) OVER (
    PARTITION BY state, session, batch_id ORDER BY bill_position, sponsor_position) = 0
