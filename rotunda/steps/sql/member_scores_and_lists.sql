-- uses: stg_committee_members
SELECT state, session, member_name, count(*) AS climate_influence_score,
       list(committee_name ORDER BY committee_name) FILTER (member_name IS NOT NULL)
           AS climate_committees
FROM stg_committee_members
GROUP BY state, session, member_name
