SELECT state, session, replace(bill_number, ' ', '') AS bill_key,
       is_climate AS judged_climate, lower(trim(stance, ' ')) AS stance
FROM bill_positions
QUALIFY row_number() OVER (
    PARTITION BY state, session, bill_key ORDER BY entered_at DESC NULLS LAST, position_id DESC) = 1
