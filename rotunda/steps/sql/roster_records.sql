-- uses: listed_members, usable_rosters
SELECT * EXCLUDE (fetched_at, response_id)
FROM listed_members
WHERE response_id IN (
    SELECT arg_max(response_id, (fetched_at, response_id)) FROM usable_rosters GROUP BY state, session)
