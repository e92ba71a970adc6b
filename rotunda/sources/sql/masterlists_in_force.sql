-- uses: usable_masterlists
SELECT * FROM usable_masterlists
QUALIFY row_number() OVER (PARTITION BY state, session ORDER BY fetched_at DESC, response_id DESC) = 1
