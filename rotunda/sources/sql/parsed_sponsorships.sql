-- uses: parsed_batch_bills
SELECT * EXCLUDE (sponsor),
       sponsor ->> '$.person.id' AS ocd_person_id,
       sponsor ->> '$.person.name' AS sponsor_name,
       sponsor ->> '$.person.party' AS party,
       sponsor ->> '$.person.current_role.title' AS role,
       sponsor ->> '$.person.current_role.district' AS district,
       coalesce((sponsor ->> 'primary')::BOOLEAN, false) AS is_primary,
       CASE WHEN (sponsor ->> 'person') IS NULL THEN 'no_person'
            WHEN (sponsor ->> '$.person.current_role') IS NULL THEN 'no_role' END AS reject_reason
FROM (
    SELECT * EXCLUDE (sponsors),
           generate_subscripts(sponsors, 1)::INT AS sponsor_position, unnest(sponsors) AS sponsor
    FROM parsed_batch_bills
)
