-- uses: climate_sponsors, climate_sponsorships
WITH shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY state, session, bill_key) AS share
    FROM climate_sponsors WHERE is_passed
),
usual_names AS (
    SELECT state, ocd_person_id, sponsor_name
    FROM climate_sponsorships
    WHERE is_passed AND sponsor_name IS NOT NULL
    GROUP BY state, ocd_person_id, sponsor_name
    QUALIFY row_number() OVER (
        PARTITION BY state, ocd_person_id ORDER BY count(*) DESC, sponsor_name) = 1
)
SELECT state, ocd_person_id, sponsor_name, count(*) AS passed_bills, sum(share) AS credit,
       count(DISTINCT session) AS sessions, min(session) AS first_session, max(session) AS last_session,
       rank() OVER (PARTITION BY state ORDER BY count(*) DESC)::INT AS state_rank
FROM shares LEFT JOIN usual_names USING (state, ocd_person_id)
GROUP BY state, ocd_person_id, sponsor_name
