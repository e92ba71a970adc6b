-- uses: current_bills, keyed_sponsorships
WITH topics(topic, rx) AS (VALUES
    ('climate',
     'climate|environment|emission|energy|pollution|greenhouse|decarbonization|sustainability'),
    ('housing', 'housing|rental|tenant|shelter'),
    ('education', 'school|teacher|pupil|campus'),
    ('health', 'clinic|nurse|pharmacy|hospice')
),
totals AS (
    SELECT state, topic, ocd_person_id, count(DISTINCT version_id) AS passed_bills
    FROM (SELECT * FROM current_bills JOIN topics ON regexp_matches(text, rx) WHERE is_passed)
    JOIN keyed_sponsorships USING (state, session, bill_key)
    WHERE ocd_person_id IS NOT NULL
    GROUP BY ALL
)
SELECT state, topic, row_number() OVER (
           PARTITION BY state, topic ORDER BY passed_bills DESC, ocd_person_id)::INT AS position,
       ocd_person_id, passed_bills
FROM totals
QUALIFY position <= 10
