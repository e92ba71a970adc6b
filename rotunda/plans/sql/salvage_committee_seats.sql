-- uses: parsed_seats
SELECT state, session, chamber, page, committee_position, seat_position, committee_name, member_name,
       seat_role, is_listed, is_rejected
FROM parsed_seats
WHERE is_newest_success
