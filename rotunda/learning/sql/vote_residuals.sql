-- Each vote minus its roll call's mean, in chambers with five or more contested roll calls.
-- uses: cast_votes
WITH contested AS (
    SELECT *, if(choice = 'yes', 1, -1) AS vote, avg(vote) OVER (PARTITION BY roll_call_id) AS mean
    FROM cast_votes
    WHERE chamber IS NOT NULL
    QUALIFY abs(mean) < 1
)
SELECT state, session, chamber, ocd_person_id, roll_call_id, vote - mean AS residual
FROM contested
QUALIFY count(DISTINCT roll_call_id) OVER (PARTITION BY state, session, chamber) >= 5
