-- uses: parsed_searches
WITH matched AS (
    SELECT *, list_position([replace(hit ->> 'billNumber', ' ', '') FOR hit IN found],
                            replace(search_text, ' ', '')) AS match_position
    FROM parsed_searches
    WHERE is_newest_success AND search_text IS NOT NULL
)
SELECT state, session, search_text, len(found)::INT AS hits, match_position,
       found[match_position] ->> 'aiSummary' AS ai_summary,
       len(found) > 0 AND match_position IS DISTINCT FROM 1 AS first_hit_wrong
FROM matched
