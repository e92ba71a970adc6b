-- uses: roster_records
SELECT * REPLACE (
    regexp_replace(image, '(?s)^.*assembly\.example\.org', 'https://www.assembly.example.org') AS image)
FROM roster_records
