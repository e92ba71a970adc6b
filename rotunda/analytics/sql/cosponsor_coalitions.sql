-- uses: climate_sponsors
WITH RECURSIVE signed AS (
    SELECT *, count(*) OVER (PARTITION BY state, ocd_person_id) AS own FROM climate_sponsors
),
linked AS (
    SELECT state, a.ocd_person_id AS one, b.ocd_person_id AS other
    FROM signed a JOIN signed b USING (state, session, bill_key)
    WHERE one <> other
    GROUP BY state, one, other, a.own, b.own
    HAVING count(*) >= 2 AND 5 * count(*) >= a.own + b.own - count(*)
),
reach(state, ocd_person_id, reached) AS (
    SELECT DISTINCT state, ocd_person_id, ocd_person_id FROM signed
    UNION
    SELECT r.state, ocd_person_id, other
    FROM reach r JOIN linked l ON l.state = r.state AND one = reached
)
SELECT state, ocd_person_id, min(reached) AS coalition_id, count(*) AS coalition_size,
       (SELECT count(*) FROM linked l WHERE l.state = r.state AND one = r.ocd_person_id) AS links
FROM reach r
GROUP BY state, ocd_person_id
