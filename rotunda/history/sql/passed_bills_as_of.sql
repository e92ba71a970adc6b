-- uses: flagged_versions
WITH known AS (
    SELECT as_of::DATE AS as_of, v.*
    FROM generate_series(DATE '2017-04-01', DATE '2025-01-01', INTERVAL 3 MONTH) quarters(as_of)
    JOIN flagged_versions v ON loaded_at < as_of
    WHERE bill_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, bill_id ORDER BY seen_at DESC, version_id DESC) = 1
)
SELECT as_of, state, count(*) AS known_bills, count(*) FILTER (is_climate) AS climate_bills,
       count(*) FILTER (is_climate AND is_passed) AS passed_climate_bills
FROM known
GROUP BY ALL
