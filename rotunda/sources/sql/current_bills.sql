-- uses: flagged_versions
SELECT *, CASE WHEN regexp_full_match(last_action_date, '\d{4}-\d\d-\d\d') AND last_action_date >= '0001'
               THEN try_cast(last_action_date AS DATE) END AS action_date
FROM flagged_versions
WHERE bill_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, session, bill_key ORDER BY seen_at DESC, version_id DESC) = 1
