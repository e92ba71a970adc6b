-- uses: parsed_committees
SELECT * EXCLUDE (seat), seat ->> '$.person.name' AS member_name, seat ->> 'role' AS seat_role,
       (seat ->> 'person') IS NULL AS is_rejected,
       EXISTS (SELECT 1 FROM committee_allowlist a
               WHERE a.chamber = s.chamber AND a.committee_name = s.committee_name) AS is_listed
FROM (
    SELECT * EXCLUDE (memberships),
           generate_subscripts(memberships, 1)::INT AS seat_position, unnest(memberships) AS seat
    FROM parsed_committees
) s
