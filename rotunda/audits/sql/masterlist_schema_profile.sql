-- uses: listed_bills
WITH fields AS (
    SELECT state, fetched_at, unnest(json_keys(entry)) AS field_name,
           unnest(json_type(entry, '$.*')) AS kind
    FROM listed_bills
),
totals AS (SELECT state, count(*) AS entries FROM listed_bills GROUP BY ALL)
SELECT state, field_name, count(*) AS present, count(*) FILTER (kind = 'NULL') AS null_values,
       any_value(entries) - count(*) AS absent,
       CASE WHEN bool_and(kind = 'NULL') THEN NULL
            WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'integer'
            WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'float'
            ELSE 'string' END AS detected_type,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM fields JOIN totals USING (state)
GROUP BY state, field_name
