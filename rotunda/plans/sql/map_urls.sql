-- The map link of each address in the rosters.
-- uses: roster_records
SELECT DISTINCT district_address AS address,
       'https://www.google.com/maps?q=' || replace(replace(replace(replace(replace(
           url_encode(district_address),
           '%21', '!'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*') AS map_url
FROM roster_records
