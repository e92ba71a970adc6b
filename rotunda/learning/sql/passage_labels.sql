-- uses: current_bills, flagged_versions, keyed_sponsorships
WITH deadlines AS (
    SELECT state, session, bill_key, min(seen_at) + INTERVAL 14 DAY AS deadline
    FROM flagged_versions GROUP BY ALL
)
SELECT state, session, bill_key, if(session < '2023', 'train', 'test') AS split, is_passed AS label,
       count(DISTINCT ocd_person_id) FILTER (s.seen_at <= deadline) AS early_sponsors
FROM current_bills
JOIN deadlines USING (state, session, bill_key)
LEFT JOIN keyed_sponsorships s USING (state, session, bill_key)
GROUP BY ALL
