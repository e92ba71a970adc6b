-- uses: member_committee_lists
SELECT * REPLACE (coalesce(climate_committees, ['No committees listed']) AS climate_committees)
FROM member_committee_lists
