-- uses: usable_rosters, listed_members
WITH nights AS (
    SELECT response_id, row_number() OVER in_order AS night, lead(fetched_at) OVER in_order AS next_at
    FROM usable_rosters
    WINDOW in_order AS (PARTITION BY state, session ORDER BY fetched_at, response_id)
),
facts AS (
    SELECT DISTINCT state, session, id, name, current_party, current_chamber, current_district,
           response_id, fetched_at, night, next_at
    FROM listed_members JOIN nights USING (response_id)
    WHERE id IS NOT NULL
),
runs AS (
    SELECT *, night - row_number() OVER (
        PARTITION BY state, session, id, name, current_party, current_chamber, current_district
        ORDER BY night) AS run
    FROM facts
)
SELECT state, session, id, name, current_party, current_chamber, current_district,
       first(response_id ORDER BY night) AS first_response_id, min(fetched_at) AS valid_from,
       last(next_at ORDER BY night) AS valid_to, count(*) AS files
FROM runs
GROUP BY state, session, id, name, current_party, current_chamber, current_district, run
