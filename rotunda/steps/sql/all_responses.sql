-- uses: landed_responses
SELECT * EXCLUDE (body) FROM landed_responses
