-- uses: parsed_searches
SELECT * EXCLUDE (hit), hit ->> 'billNumber' AS bill_number, hit ->> 'aiSummary' AS ai_summary
FROM (
    SELECT state, session, search_text, generate_subscripts(found, 1)::INT AS hit_position,
           unnest(found) AS hit
    FROM parsed_searches
    WHERE is_newest
)
