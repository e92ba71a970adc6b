-- uses: climate_sponsors
WITH signed AS (
    SELECT *, count(*) OVER (PARTITION BY state, session, ocd_person_id) AS own FROM climate_sponsors
)
SELECT state, session, a.ocd_person_id AS person_a, b.ocd_person_id AS person_b,
       count(*) AS shared_bills, count(*) FILTER (a.is_passed) AS shared_passed,
       count(*) / (a.own + b.own - count(*)) AS overlap
FROM signed a JOIN signed b USING (state, session, bill_key)
WHERE person_a < person_b
GROUP BY state, session, person_a, person_b, a.own, b.own
HAVING count(*) >= 2
