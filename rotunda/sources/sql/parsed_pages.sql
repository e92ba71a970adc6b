-- Each committee response once. doc is null if it failed.
WITH once AS (
    SELECT DISTINCT * EXCLUDE (body),
           CASE WHEN http_status < 400 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
                THEN try_cast(body AS JSON) END AS doc
    FROM committee_pages
)
SELECT *, json_extract(doc, '$.results[*]') AS committees,
       CASE WHEN doc IS NULL THEN 'failed' WHEN len(committees) > 0 THEN 'good' ELSE 'empty' END AS kind,
       row_number() OVER newest_first = 1 AS is_newest,
       doc IS NOT NULL AND count(doc) OVER newest_first = 1 AS is_newest_success
FROM once
WINDOW newest_first AS (
    PARTITION BY state, session, chamber, page ORDER BY fetched_at DESC, response_id DESC)
