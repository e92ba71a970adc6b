-- Each search response once. doc is null if it failed.
WITH once AS (
    SELECT DISTINCT * EXCLUDE (body),
           CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
                THEN try_cast(body AS JSON) END AS doc
    FROM summary_searches
)
SELECT *, json_extract(doc, '$.bills[*]') AS found, doc ->> '$.bills[0].aiSummary' AS first_summary,
       row_number() OVER newest_first = 1 AS is_newest,
       doc IS NOT NULL AND count(doc) OVER newest_first = 1 AS is_newest_success
FROM once
WINDOW newest_first AS (
    PARTITION BY state, session, search_text ORDER BY fetched_at DESC, response_id DESC)
