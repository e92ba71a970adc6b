WITH tidied AS (
    SELECT state, session, replace(bill_number, ' ', '') AS bill_key, position_id, is_climate,
           lower(trim(stance, ' ')) AS stance, entered_at
    FROM bill_positions
)
SELECT *, EXISTS (
    SELECT 1 FROM bill_versions v
    WHERE v.state = t.state AND v.session = t.session AND replace(number, ' ', '') = t.bill_key
) AS known_bill
FROM tidied t
WHERE bill_key <> '' AND (stance IS NULL OR stance IN ('support', 'oppose', 'neutral'))
QUALIFY row_number() OVER (
    PARTITION BY state, session, bill_key ORDER BY entered_at DESC NULLS LAST, position_id DESC) = 1
