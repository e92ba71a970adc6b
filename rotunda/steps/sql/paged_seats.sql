-- uses: parsed_seats
SELECT state, session, chamber, page, committee_position, committee_name, seat_position, member_name,
       seat_role, CASE WHEN is_rejected THEN 'no_person' END AS reject_reason
FROM parsed_seats
WHERE is_newest
