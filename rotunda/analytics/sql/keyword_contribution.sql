-- uses: current_bills
WITH keywords AS (
    SELECT unnest(['climate', 'environment', 'emission', 'energy', 'pollution', 'greenhouse',
                   'decarbonization', 'zero-emission', 'sustainability']) AS keyword
),
tested AS (
    SELECT keyword, text, is_passed, contains(text, keyword) AS hit,
           count(*) FILTER (hit) OVER (PARTITION BY state, session, bill_key) AS hits
    FROM keywords LEFT JOIN current_bills ON true
)
SELECT keyword, count(*) FILTER (hit) AS matched_bills,
       count(*) FILTER (hit AND is_passed) AS passed_bills,
       count(*) FILTER (hit AND hits = 1) AS sole_bills,
       count(*) FILTER (hit AND NOT regexp_matches(text, '(^|[^A-Za-z])' || keyword))
           AS inside_word_bills,
       count(*) FILTER (NOT hit AND contains(lower(regexp_replace(text, '[^ -~]', '?', 'g')), keyword))
           AS case_missed_bills
FROM tested
GROUP BY keyword
