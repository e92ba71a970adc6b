-- uses: parsed_pages, paging_stops
SELECT state, session, chamber, page, len(committees)::INT AS committees
FROM parsed_pages JOIN paging_stops USING (state, session, chamber)
WHERE is_newest AND page >= 1 AND page < stop_page
