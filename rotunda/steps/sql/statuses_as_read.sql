-- NaN is found by its text, since DuckDB may rule it out from Parquet statistics that omit it.
SELECT version_id, CASE WHEN status::VARCHAR <> 'nan' THEN status END AS status FROM bill_versions
