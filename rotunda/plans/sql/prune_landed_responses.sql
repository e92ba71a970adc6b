-- uses: landed_responses, ingest_rejects
WITH once AS (
    SELECT DISTINCT l.*, r.reason IS NULL AS is_good
    FROM landed_responses l LEFT JOIN ingest_rejects r USING (source, response_id)
)
SELECT source, response_id, state, session, fetched_at, http_status, length(body) AS body_chars
FROM once
WINDOW newest_first AS (
    PARTITION BY source, state, session, chamber, page, batch_id, search_text
    ORDER BY fetched_at DESC, response_id DESC)
QUALIFY fetched_at >= '2026-09-21' OR row_number() OVER newest_first = 1
     OR (is_good AND count_if(is_good) OVER newest_first = 1)
