WITH mentioned AS (
    SELECT state, session, 'sponsorships' AS source, sponsor_name AS name, count(*) AS source_rows
    FROM sponsorships GROUP BY ALL
    UNION ALL
    SELECT state, session, 'committee_seats', member_name, count(*) FROM committee_seats GROUP BY ALL
)
SELECT state, session, source, name, source_rows, count(roster_row_id) AS roster_matches,
       count(DISTINCT ocd_person_id) AS distinct_people,
       if(roster_matches = 0, 'unmatched', 'ambiguous') AS problem
FROM mentioned LEFT JOIN legislators USING (state, session, name)
GROUP BY state, session, source, name, source_rows
HAVING roster_matches <> 1
