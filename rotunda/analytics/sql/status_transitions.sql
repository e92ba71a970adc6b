-- NaN is found by its text, since DuckDB may rule it out from Parquet statistics that omit it.
-- uses: bill_status_history, flagged_versions
WITH bills AS (
    SELECT bill_id, state, is_climate FROM flagged_versions
    WHERE status::VARCHAR <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY seen_at DESC, version_id DESC) = 1
),
moves AS (
    SELECT a.bill_id, a.status AS from_status, b.status AS to_status,
           b.valid_from::DATE - a.valid_from::DATE AS wait
    FROM bill_status_history a
    JOIN bill_status_history b ON b.bill_id = a.bill_id AND b.period_number = a.period_number + 1
)
SELECT state, is_climate, from_status, to_status, count(*) AS transitions,
       count(DISTINCT bill_id) AS bills, median(wait)::DOUBLE AS median_days, max(wait)::INT AS max_days
FROM moves JOIN bills USING (bill_id)
GROUP BY ALL
