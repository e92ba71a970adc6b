-- uses: current_bills, keyed_sponsorships
WITH idle AS (
    SELECT *, (max(action_date) OVER (PARTITION BY state, session) - action_date)::INT AS idle_days
    FROM current_bills
),
contacts AS (
    SELECT state, session, bill_key, list(DISTINCT sponsor_name ORDER BY sponsor_name) AS people
    FROM keyed_sponsorships WHERE is_primary AND sponsor_name IS NOT NULL
    GROUP BY ALL
)
SELECT state, session, bill_key, title, status, action_date, idle_days,
       coalesce(people, []) AS primary_sponsors
FROM idle LEFT JOIN contacts USING (state, session, bill_key)
WHERE is_climate AND status IN (1, 2, 3) AND idle_days >= 180
