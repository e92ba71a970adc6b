SELECT * FROM legislators
WHERE ocd_person_id IS NOT NULL
QUALIFY roster_row_id = max(roster_row_id) OVER (PARTITION BY state, session, ocd_person_id)
