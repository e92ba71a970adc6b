-- uses: current_bills, current_positions
WITH judged AS (
    SELECT *, lower(regexp_replace(text, '[^ -~]', '?', 'g')) AS folded,
        '(climate|environment|emission|energy|pollution|greenhouse|decarbonization|sustainability)' AS rx
    FROM current_bills JOIN current_positions USING (state, session, bill_key)
),
flags AS (
    SELECT rule_name, judged_climate AS truth, CASE rule_name
        WHEN 'exact' THEN is_climate
        WHEN 'title_only' THEN regexp_matches(coalesce(title, ''), rx)
        WHEN 'any_case' THEN regexp_matches(folded, rx)
        ELSE regexp_matches(folded, '(^|[^a-z])' || rx) END AS flagged
    FROM unnest(['exact', 'title_only', 'any_case', 'word_start']) rules(rule_name)
    LEFT JOIN judged ON true
)
SELECT rule_name,
       count(*) FILTER (flagged AND truth) AS true_positives,
       count(*) FILTER (flagged AND NOT truth) AS false_positives,
       count(*) FILTER (NOT flagged AND truth) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT truth) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM flags
GROUP BY rule_name
