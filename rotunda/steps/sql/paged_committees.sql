-- uses: parsed_committees
SELECT state, session, chamber, page, committee_position, committee_name,
       len(memberships)::INT AS seats
FROM parsed_committees
WHERE is_newest
