-- uses: cast_votes, current_positions
WITH deciding AS (
    SELECT roll_call_id FROM roll_calls
    WHERE motion = 'passage'
    QUALIFY row_number() OVER (
        PARTITION BY state, session, replace(bill_number, ' ', ''), chamber
        ORDER BY voted_at DESC NULLS LAST, roll_call_id DESC) = 1
),
scores AS (
    SELECT state, session, ocd_person_id, count(*) AS scored_votes,
           count(*) FILTER ((choice = 'yes') = (stance = 'support')) AS aligned_votes,
           aligned_votes / scored_votes AS score
    FROM cast_votes
    JOIN deciding USING (roll_call_id)
    JOIN current_positions USING (state, session, bill_key)
    WHERE stance IN ('support', 'oppose')
    GROUP BY state, session, ocd_person_id
)
SELECT *, rank() OVER (PARTITION BY state, session ORDER BY score DESC)::INT AS score_rank FROM scores
