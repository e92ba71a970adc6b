-- uses: stg_committee_members
SELECT state, session, member_name, count(*) AS climate_influence_score
FROM stg_committee_members
GROUP BY ALL
