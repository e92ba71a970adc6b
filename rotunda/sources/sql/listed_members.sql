-- The records of every usable roster file.
-- uses: usable_rosters
WITH files AS (
    SELECT * EXCLUDE (body), [
        [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)]
        FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM usable_rosters
),
records AS (
    SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines[2:]) AS raw FROM files
),
cleaned AS (
    SELECT *, [
        CASE WHEN cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
        THEN cell END FOR cell IN raw
    ] AS cells
    FROM records
)
SELECT state, session, fetched_at, response_id,
       cells[list_position(header, 'id')] AS id,
       cells[list_position(header, 'name')] AS name,
       cells[list_position(header, 'current_party')] AS current_party,
       cells[list_position(header, 'current_district')] AS current_district,
       cells[list_position(header, 'current_chamber')] AS current_chamber,
       cells[list_position(header, 'gender')] AS gender,
       cells[list_position(header, 'email')] AS email,
       cells[list_position(header, 'birth_date')] AS birth_date,
       cells[list_position(header, 'image')] AS image,
       cells[list_position(header, 'district_address')] AS district_address,
       cells[list_position(header, 'district_voice')] AS district_voice
FROM cleaned
