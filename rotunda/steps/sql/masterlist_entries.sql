-- uses: masterlists_in_force
SELECT state, session, entry ->> 'bill_id' AS bill_id, entry ->> 'number' AS number,
       entry ->> 'title' AS title, entry ->> 'session_id' AS session_id,
       entry ->> 'session_name' AS session_name
FROM (SELECT state, session, unnest(json_extract(list, '$.*')) AS entry FROM masterlists_in_force)
