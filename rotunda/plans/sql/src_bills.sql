-- uses: listed_bills, masterlists_in_force
SELECT * EXCLUDE (fetched_at, response_id, entry)
FROM listed_bills SEMI JOIN masterlists_in_force USING (response_id)
