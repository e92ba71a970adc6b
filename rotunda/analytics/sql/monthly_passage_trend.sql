-- uses: current_bills
WITH passed AS (
    SELECT state, date_trunc('month', action_date)::DATE AS month_start, count(*) AS n
    FROM current_bills WHERE is_climate AND is_passed AND action_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT state,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM passed GROUP BY state
)
SELECT state, month_start, coalesce(n, 0) AS passed_bills,
       sum(passed_bills) OVER (PARTITION BY state ORDER BY month_start)::BIGINT AS running_total,
       sum(passed_bills) OVER (PARTITION BY state ORDER BY month_start ROWS 11 PRECEDING)::BIGINT
           AS trailing_year
FROM months LEFT JOIN passed USING (state, month_start)
