-- uses: parsed_pages
SELECT * EXCLUDE (committee), committee ->> 'name' AS committee_name,
       json_extract(committee, '$.memberships[*]') AS memberships
FROM (
    SELECT state, session, chamber, page, is_newest, is_newest_success,
           generate_subscripts(committees, 1)::INT AS committee_position, unnest(committees) AS committee
    FROM parsed_pages
)
