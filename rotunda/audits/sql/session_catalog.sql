-- uses: masterlists_in_force, listed_bills
WITH sessions AS (
    SELECT state, session, arg_max(response_id, (fetched_at, response_id)) AS last_id
    FROM masterlist_responses GROUP BY ALL
)
SELECT state, session,
       (list ->> '$.session.session_id')::BIGINT AS session_id,
       (list ->> '$.session.year_start')::INT AS year_start,
       (list ->> '$.session.year_end')::INT AS year_end,
       list ->> '$.session.session_name' AS session_name,
       (list ->> '$.session.special')::INT = 1 AS is_special,
       (list ->> '$.session.sine_die')::INT = 1 AS is_adjourned,
       (SELECT count(*) FROM listed_bills b WHERE b.response_id = f.response_id) AS bills,
       fetched_at AS listed_at, last_id IS DISTINCT FROM response_id AS is_stale
FROM sessions LEFT JOIN masterlists_in_force f USING (state, session)
