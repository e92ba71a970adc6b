WITH verdicts AS (
    SELECT state, 'bill_id_null' AS check_name, bill_id IS NULL AS fails FROM bill_versions
    UNION ALL
    SELECT state, 'status_invalid', coalesce(status NOT IN (1, 2, 3, 4, 5, 6), true) FROM bill_versions
    UNION ALL
    SELECT state, 'date_invalid', last_action_date IS NOT NULL AND (
        length(last_action_date) <> 10
        OR try_cast(last_action_date AS DATE)::VARCHAR IS DISTINCT FROM last_action_date)
    FROM bill_versions
    UNION ALL
    SELECT state, 'sponsorship_copy', row_number() OVER (PARTITION BY sponsorship_id) > 1
    FROM sponsorships
    UNION ALL
    SELECT state, 'sponsorship_without_bill', NOT EXISTS (
        SELECT 1 FROM bill_versions v
        WHERE v.state = s.state AND v.session = s.session
          AND replace(v.number, ' ', '') = replace(s.bill_number, ' ', ''))
    FROM sponsorships s
    UNION ALL
    SELECT state, 'sponsor_not_in_roster', NOT EXISTS (
        SELECT 1 FROM legislators l
        WHERE l.state = s.state AND l.session = s.session AND l.ocd_person_id = s.ocd_person_id)
    FROM sponsorships s
    UNION ALL
    SELECT state, 'name_repeated', count(name) OVER (PARTITION BY state, session, name) > 1
    FROM legislators
    UNION ALL
    SELECT state, 'member_not_in_roster', NOT EXISTS (
        SELECT 1 FROM legislators l
        WHERE l.state = c.state AND l.session = c.session AND l.name = c.member_name)
    FROM committee_seats c
)
SELECT state, check_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
       failed_rows = 0 AS passed
FROM verdicts
GROUP BY state, check_name
