-- uses: roster_records
SELECT state, session, id, image,
       regexp_replace(image, '(?s)^.*assembly\.example\.org', 'https://www.assembly.example.org')
           AS repaired_image
FROM roster_records
