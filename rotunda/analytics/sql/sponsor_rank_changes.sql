-- uses: climate_sponsors
WITH turns AS (
    SELECT *, lag(session) OVER (PARTITION BY state ORDER BY session) AS previous_session
    FROM (SELECT DISTINCT state, session FROM bill_versions)
),
ranked AS (
    SELECT state, session, ocd_person_id, count(*) AS bills,
           rank() OVER (PARTITION BY state, session ORDER BY count(*) DESC)::INT AS place
    FROM climate_sponsors WHERE is_passed
    GROUP BY state, session, ocd_person_id
),
earlier AS (
    SELECT t.state, t.session, ocd_person_id, bills, place
    FROM turns t JOIN ranked r ON r.state = t.state AND r.session = t.previous_session
)
SELECT state, session, ocd_person_id, previous_session,
       coalesce(r.bills, 0) AS passed_bills, r.place AS sponsor_rank,
       coalesce(e.bills, 0) AS previous_bills, e.place AS previous_rank, e.place - r.place AS rank_gain
FROM ranked r FULL JOIN earlier e USING (state, session, ocd_person_id) JOIN turns USING (state, session)
WHERE previous_session IS NOT NULL
