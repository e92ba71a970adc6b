-- uses: landed_responses
WITH judged AS (
    SELECT *, coalesce(if(source = 'summary_searches', http_status = 200, http_status < 400), false)
               AS is_ok
    FROM landed_responses
),
newest AS (
    SELECT *, max(fetched_at) FILTER (is_ok) OVER request AS answered_at
    FROM judged
    WINDOW request AS (PARTITION BY source, state, session, chamber, page, batch_id, search_text)
    QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT state, session, source, count(*) AS requests, count(*) FILTER (NOT is_ok) AS failing,
       count(*) - count(answered_at) AS never_answered, max(fetched_at) AS last_fetched_at,
       min(answered_at) AS oldest_answer_at
FROM newest
GROUP BY ALL
