-- uses: landed_responses
SELECT source, response_id, state, session, http_status
FROM landed_responses
WHERE http_status = 200 OR (http_status < 400 AND source <> 'summary_searches')
