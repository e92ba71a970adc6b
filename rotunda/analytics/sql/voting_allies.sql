-- uses: cast_votes
WITH compared AS (
    SELECT a.state, a.session, a.ocd_person_id, b.ocd_person_id AS ally_id, count(*) AS common_votes,
           count(*) FILTER (a.choice = b.choice) AS same_votes, same_votes / common_votes AS agreement
    FROM cast_votes a JOIN cast_votes b USING (roll_call_id)
    WHERE a.ocd_person_id <> b.ocd_person_id
    GROUP BY a.state, a.session, a.ocd_person_id, b.ocd_person_id
    HAVING common_votes >= 3
)
SELECT state, session, ocd_person_id,
       row_number() OVER (PARTITION BY state, session, ocd_person_id
                          ORDER BY agreement DESC, common_votes DESC, ally_id)::INT AS position,
       ally_id, common_votes, same_votes, agreement
FROM compared
QUALIFY position <= 3
