-- Each successful response that holds a master list, once.
SELECT DISTINCT state, session, fetched_at, response_id, try_cast(body AS JSON) -> 'masterlist' AS list
FROM masterlist_responses
WHERE http_status < 400 AND json_type(try_cast(body AS JSON) -> 'masterlist') = 'OBJECT'
