-- uses: climate_sponsors, current_positions
WITH totals AS (
    SELECT state, session, ocd_person_id, count(*) AS passed_bills,
           count(*) FILTER (stance = 'support') AS supported_bills,
           count(*) FILTER (stance = 'oppose') AS opposed_bills,
           count(*) FILTER (coalesce(stance, '') NOT IN ('support', 'oppose')) AS unrated_bills,
           supported_bills - opposed_bills AS net_bills
    FROM climate_sponsors LEFT JOIN current_positions USING (state, session, bill_key)
    WHERE is_passed
    GROUP BY state, session, ocd_person_id
)
SELECT *, rank() OVER (PARTITION BY state, session ORDER BY passed_bills DESC)::INT AS count_rank,
       rank() OVER (PARTITION BY state, session ORDER BY net_bills DESC)::INT AS net_rank
FROM totals
