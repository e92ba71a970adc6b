-- One row per roll call and person who is listed on exactly one side.
SELECT roll_call_id, state, session, replace(bill_number, ' ', '') AS bill_key, chamber,
       vote.ocd_person_id AS ocd_person_id, min(vote.choice) AS choice
FROM (SELECT * EXCLUDE (votes), unnest(votes) AS vote FROM roll_calls)
WHERE vote.ocd_person_id IS NOT NULL AND vote.choice IN ('yes', 'no')
GROUP BY ALL
HAVING count(DISTINCT vote.choice) = 1
