-- uses: search_hits
SELECT state, session, search_text, ai_summary FROM search_hits WHERE hit_position = 1
