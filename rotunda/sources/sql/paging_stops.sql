-- The good pages that count up from 1 without a gap are read; the next one is the stop.
-- uses: parsed_pages
SELECT state, session, chamber, (1 + count(*) FILTER (kind = 'good' AND page = nth))::INT AS stop_page
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY state, session, chamber, kind, page >= 1 ORDER BY page) AS nth
    FROM parsed_pages WHERE is_newest
)
GROUP BY ALL
