-- uses: batched_sponsorships
SELECT state, session, count(*) AS sponsorships, count(*) FILTER (NOT is_primary) AS not_primary,
       count(*) - count(COLUMNS('^(ocd_person_id|sponsor_name|party|role|district)$')) AS 'no_\0'
FROM batched_sponsorships
GROUP BY state, session
