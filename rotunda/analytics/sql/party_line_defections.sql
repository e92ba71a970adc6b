-- uses: cast_votes, current_bills, current_members
WITH sized AS (
    SELECT state, session, ocd_person_id, current_party AS party,
           count(*) OVER (PARTITION BY roll_call_id, current_party, choice) AS alike,
           count(*) OVER (PARTITION BY roll_call_id, current_party) AS voters
    FROM cast_votes
    JOIN current_bills USING (state, session, bill_key)
    JOIN current_members USING (state, session, ocd_person_id)
    WHERE is_climate AND current_party IS NOT NULL
)
SELECT state, session, ocd_person_id, party, count(*) AS line_votes,
       count(*) FILTER (2 * alike < voters) AS defections, defections / line_votes AS defection_rate
FROM sized
WHERE 2 * alike <> voters
GROUP BY state, session, ocd_person_id, party
