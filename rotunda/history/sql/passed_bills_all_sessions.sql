-- uses: current_bills, stg_passed_bills
SELECT 'archive' AS origin, state, session, bill_key, title, last_action, last_action_date, action_date
FROM current_bills
WHERE is_climate AND is_passed
UNION ALL
SELECT 'landed', state, session, replace(bill_number, ' ', ''), title, last_action, last_action_date,
       CASE WHEN regexp_full_match(last_action_date, '\d{4}-\d\d-\d\d') AND last_action_date >= '0001'
            THEN try_cast(last_action_date AS DATE) END
FROM stg_passed_bills
