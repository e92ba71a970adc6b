-- NaN is found by its text, since DuckDB may rule it out from Parquet statistics that omit it.
SELECT bill_id, version_id, state, session, number, title, description,
       CASE WHEN status::VARCHAR <> 'nan' THEN status END AS status,
       last_action, last_action_date, seen_at
FROM bill_versions
WHERE bill_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY seen_at DESC, version_id DESC) = 1
