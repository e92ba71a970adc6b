-- uses: member_scores_and_lists
SELECT * EXCLUDE (climate_influence_score) FROM member_scores_and_lists
