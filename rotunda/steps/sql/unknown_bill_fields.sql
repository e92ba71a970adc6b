-- uses: listed_bills, masterlists_in_force
SELECT * FROM (
    SELECT state, session, bill_id, unnest(json_keys(entry)) AS field_name,
           unnest(json_extract_string(entry, '$.*')) AS value
    FROM listed_bills SEMI JOIN masterlists_in_force USING (response_id)
)
WHERE field_name NOT IN (
    'bill_id', 'number', 'title', 'description', 'status', 'last_action', 'last_action_date',
    -- The session's metadata.
    'session_id', 'state_id', 'year_start', 'year_end', 'prefile', 'sine_die', 'prior', 'special',
    'session_tag', 'session_title', 'session_name')
