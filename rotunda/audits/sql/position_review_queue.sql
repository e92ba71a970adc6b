-- uses: current_bills, flagged_versions
WITH reviews AS (
    SELECT state, session, replace(bill_number, ' ', '') AS bill_key, max(entered_at) AS reviewed_at
    FROM bill_positions GROUP BY ALL
),
as_reviewed AS (
    SELECT state, session, bill_key, version_id, description
    FROM flagged_versions JOIN reviews USING (state, session, bill_key)
    WHERE seen_at <= reviewed_at
    QUALIFY row_number() OVER (
        PARTITION BY state, session, bill_key ORDER BY seen_at DESC, version_id DESC) = 1
)
SELECT state, session, bill_key, if(reviewed_at IS NULL, 'unreviewed', 'text_changed') AS reason,
       title, seen_at, reviewed_at
FROM current_bills b
LEFT JOIN reviews USING (state, session, bill_key)
LEFT JOIN as_reviewed a USING (state, session, bill_key)
WHERE is_climate AND (
    reviewed_at IS NULL OR (a.version_id IS NOT NULL AND a.description IS DISTINCT FROM b.description))
