-- uses: parsed_seats, pages_read
SELECT state, session, committee_name, member_name, chamber
FROM parsed_seats SEMI JOIN pages_read USING (state, session, chamber, page)
WHERE is_newest AND is_listed
QUALIFY NOT bool_or(is_rejected) OVER (
    PARTITION BY state, session, chamber ORDER BY page, committee_position, seat_position)
