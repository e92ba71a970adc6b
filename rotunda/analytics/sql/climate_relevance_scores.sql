-- uses: current_bills
WITH worded AS (
    SELECT state, session, bill_key, regexp_extract_all(text, '[A-Za-z]+') AS words,
           len(words) AS word_count, count(*) OVER () AS bills, avg(word_count) OVER () AS mean_words
    FROM current_bills
),
counted AS (
    SELECT *, len([w FOR w IN words IF starts_with(lower(w), keyword)]) AS f,
           count(*) FILTER (f > 0) OVER (PARTITION BY keyword) AS n
    FROM worded, unnest(['climate', 'environment', 'emission', 'energy', 'pollution', 'greenhouse',
                         'decarbonization', 'sustainability']) keywords(keyword)
)
SELECT state, session, bill_key, word_count, sum(f)::BIGINT AS keyword_hits,
       sum(ln(1 + (bills - n + 0.5) / (n + 0.5)) * 2.2 * f
           / (f + 1.2 * (0.25 + 0.75 * word_count / mean_words))) AS score
FROM counted
WHERE f > 0
GROUP BY ALL
