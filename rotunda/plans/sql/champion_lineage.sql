-- uses: leading_sponsors, parsed_sponsorships, passed_bills_in_batches, bills_on_topic
-- uses: masterlists_in_force, usable_rosters, src_legislators
WITH signed AS (
    SELECT state, session, batch_id, sponsor_name, party, replace(bill_number, ' ', '') AS bill_key
    FROM parsed_sponsorships
    SEMI JOIN passed_bills_in_batches USING (state, session, batch_id, bill_position)
    WHERE is_newest
    QUALIFY count(reject_reason) OVER (
        PARTITION BY state, session, batch_id ORDER BY bill_position, sponsor_position) = 0
),
batches AS (
    SELECT state, session, batch_id, arg_max(response_id, (fetched_at, response_id)) AS response_id
    FROM bill_batches GROUP BY ALL
),
counts AS (
    SELECT state, session, sponsor_name, party, bill_key, count(*) AS counted,
           list_sort(list(DISTINCT response_id)) AS batch_response_ids
    FROM signed JOIN batches USING (state, session, batch_id)
    GROUP BY ALL
),
bills AS (
    SELECT state, session, replace(number, ' ', '') AS bill_key,
           list_sort(list(DISTINCT bill_id)) AS bill_ids, list_sort(list(DISTINCT word)) AS keywords
    FROM bills_on_topic, unnest(['climate', 'environment', 'emission', 'energy', 'pollution', 'greenhouse',
                                 'decarbonization', 'zero-emission', 'sustainability']) AS topic(word)
    WHERE status = 4 AND (contains(title, word) OR contains(description, word))
    GROUP BY ALL
),
profiles AS (
    SELECT state, session, name AS sponsor_name,
           arg_max(response_id, (fetched_at, response_id)) AS roster_response_id
    FROM src_legislators JOIN usable_rosters USING (state, session)
    GROUP BY ALL
),
credited AS (
    SELECT * FROM counts c
    SEMI JOIN leading_sponsors l ON l.state = c.state AND l.session = c.session
        AND l.sponsor_name IS NOT DISTINCT FROM c.sponsor_name AND l.party IS NOT DISTINCT FROM c.party
)
SELECT state, session, sponsor_name, party, bill_key, counted, bill_ids, keywords,
       response_id AS masterlist_response_id, batch_response_ids, roster_response_id
FROM credited
JOIN bills USING (state, session, bill_key)
JOIN masterlists_in_force USING (state, session)
LEFT JOIN profiles USING (state, session, sponsor_name)
