-- NaN is found by its text, since DuckDB may rule it out from Parquet statistics that omit it.
-- uses: flagged_versions
WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY bill_id ORDER BY seen_at, version_id) AS opens
    FROM flagged_versions
    WHERE bill_id IS NOT NULL AND status::VARCHAR <> 'nan'
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY bill_id ORDER BY seen_at, version_id)::INT
        AS period_number
    FROM marked
),
sized AS (SELECT *, count(*) OVER (PARTITION BY bill_id, period_number) AS versions FROM numbered)
SELECT bill_id, period_number, state, session, status, seen_at AS valid_from,
       lead(seen_at) OVER (PARTITION BY bill_id ORDER BY period_number) AS valid_to,
       valid_to IS NULL AS is_current, versions
FROM sized
WHERE opens
