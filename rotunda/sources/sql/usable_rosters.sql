-- Each successful roster file whose first line names a "name" column, once.
SELECT DISTINCT state, session, fetched_at, response_id, body
FROM roster_files
WHERE http_status < 400 AND regexp_matches(split_part(body, chr(10), 1), '(^|,)(name|"name")(,|\r?$)')
