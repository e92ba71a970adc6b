-- uses: ingest_rejects, stg_passed_bills, batched_sponsorships, passed_bills_in_batches
-- uses: committee_page_audit, parsed_seats, usable_masterlists
-- Where a session's newest successful master list is usable, its earlier bodies are not read.
WITH settled_at_once AS (
    SELECT state, session FROM usable_masterlists
    WHERE response_id IN (
        SELECT arg_max(response_id, (fetched_at, response_id))
        FROM masterlist_responses WHERE http_status < 400 GROUP BY state, session)
),
cut_batches AS (
    SELECT state, session, arg_min(reject_reason, (bill_position, sponsor_position)) AS reason
    FROM batched_sponsorships
    SEMI JOIN passed_bills_in_batches USING (state, session, batch_id, bill_position)
    WHERE reject_reason IS NOT NULL
    GROUP BY state, session, batch_id
),
chamber_ends AS (
    SELECT state, session, if(
        bool_or(is_newest AND is_listed AND is_rejected AND page >= 1 AND page < stop_page),
        'no_person', 'page_' || stop_reason) AS reason
    FROM committee_page_audit LEFT JOIN parsed_seats USING (state, session, chamber)
    GROUP BY state, session, chamber, stop_reason
),
everything AS (
    SELECT state, session, if(source = 'roster_files', 'src_legislators', 'src_bills') AS table_name,
           reason
    FROM ingest_rejects r
    ANTI JOIN settled_at_once s ON s.state = r.state AND s.session = r.session
        AND source = 'masterlist_responses' AND reason = 'bad_body'
    WHERE source IN ('masterlist_responses', 'roster_files')
    UNION ALL
    SELECT state, session, 'stg_sponsors', reason
    FROM ingest_rejects WHERE source = 'bill_batches' AND NOT superseded
    UNION ALL
    SELECT state, session, 'stg_sponsors', reason FROM cut_batches
    UNION ALL
    SELECT state, session, 'stg_committee_members', reason
    FROM chamber_ends WHERE reason <> 'page_empty'
    UNION ALL
    SELECT state, session, 'stg_summaries', reason
    FROM ingest_rejects JOIN stg_passed_bills USING (state, session)
    WHERE source = 'summary_searches' AND NOT superseded AND request_key = bill_number
)
SELECT *, count(*) AS rejects FROM everything GROUP BY ALL
