-- The bills of each successful batch response.
WITH once AS (
    SELECT DISTINCT * EXCLUDE (body),
           CASE WHEN http_status < 400 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
                THEN try_cast(body AS JSON) END AS doc
    FROM bill_batches
),
ranked AS (
    SELECT state, session, batch_id, json_extract(doc, '$.results[*]') AS bills,
           row_number() OVER newest_first = 1 AS is_newest,
           count(doc) OVER newest_first = 1 AS is_newest_success
    FROM once
    WINDOW newest_first AS (
        PARTITION BY state, session, batch_id ORDER BY fetched_at DESC, response_id DESC)
)
SELECT * EXCLUDE (bill), bill ->> 'identifier' AS bill_number, bill ->> 'id' AS ocd_bill_id,
       json_extract(bill, '$.sponsorships[*]') AS sponsors
FROM (
    SELECT * EXCLUDE (bills), generate_subscripts(bills, 1)::INT AS bill_position, unnest(bills) AS bill
    FROM ranked
)
