WITH RECURSIVE linked AS (
    SELECT a.roster_row_id AS one, b.roster_row_id AS other
    FROM legislators a JOIN legislators b USING (state)
    WHERE nullif(a.ocd_person_id, '') = b.ocd_person_id
       OR nullif(lower(trim(a.email, ' ')), '') = lower(trim(b.email, ' '))
),
reach(roster_row_id, reached) AS (
    SELECT roster_row_id, roster_row_id FROM legislators
    UNION
    SELECT roster_row_id, other FROM reach JOIN linked ON one = reached
),
mapping AS (SELECT roster_row_id, min(reached) AS identity_id FROM reach GROUP BY ALL),
people AS (
    SELECT identity_id, any_value(state) AS state, count(DISTINCT session) AS sessions,
           count(DISTINCT nullif(ocd_person_id, '')) AS person_ids,
           last(name ORDER BY session, roster_row_id) FILTER (name IS NOT NULL) AS latest_name
    FROM legislators JOIN mapping USING (roster_row_id)
    GROUP BY identity_id
)
SELECT roster_row_id, state, identity_id, sessions, person_ids, latest_name
FROM mapping JOIN people USING (identity_id)
