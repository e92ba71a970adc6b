-- uses: landed_responses, usable_masterlists, usable_rosters
WITH judged AS (
    SELECT DISTINCT source, response_id, state, session, fetched_at,
           coalesce(chamber || '/' || page, batch_id::VARCHAR, search_text) AS request_key, http_status,
           CASE
               WHEN http_status IS NULL THEN 'no_connection'
               WHEN http_status >= 400 OR (source = 'summary_searches' AND http_status <> 200)
                   THEN 'http_error'
               WHEN NOT CASE source
                   WHEN 'masterlist_responses'
                       THEN response_id IN (SELECT response_id FROM usable_masterlists)
                   WHEN 'roster_files' THEN response_id IN (SELECT response_id FROM usable_rosters)
                   ELSE json_type(try_cast(body AS JSON)) IS NOT DISTINCT FROM 'OBJECT' END
                   THEN 'bad_body'
               WHEN source = 'summary_searches' AND (try_cast(body AS JSON) -> '$.bills[0]') IS NULL
                   THEN 'no_hit'
           END AS reason
    FROM landed_responses
)
SELECT * EXCLUDE (fetched_at), row_number() OVER (
    PARTITION BY source, state, session, request_key ORDER BY fetched_at DESC, response_id DESC
) > 1 AS superseded
FROM judged
QUALIFY reason IS NOT NULL
