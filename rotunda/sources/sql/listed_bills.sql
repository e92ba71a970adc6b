-- The bills of every usable master list.
-- uses: usable_masterlists
SELECT state, session, fetched_at, response_id, entry,
       (entry ->> 'bill_id')::BIGINT AS bill_id,
       entry ->> 'number' AS number,
       entry ->> 'title' AS title,
       entry ->> 'description' AS description,
       CASE WHEN isfinite(try_cast(entry ->> 'status' AS DOUBLE))
            THEN try_cast(entry ->> 'status' AS DOUBLE) END AS status,
       entry ->> 'last_action' AS last_action,
       entry ->> 'last_action_date' AS last_action_date
FROM (SELECT * EXCLUDE (list), unnest(json_extract(list, '$.*')) AS entry FROM usable_masterlists)
WHERE (entry ->> 'bill_id') IS NOT NULL
