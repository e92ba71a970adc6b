SELECT * REPLACE (
    CASE WHEN isfinite(status) THEN status END AS status,
    replace(strftime(seen_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS seen_at,
    replace(strftime(loaded_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS loaded_at)
FROM bill_versions
