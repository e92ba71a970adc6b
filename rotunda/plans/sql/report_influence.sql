-- uses: member_scores_and_lists, roster_profiles
SELECT m.*, current_party AS party, r.* EXCLUDE (state, session, name, current_party)
FROM member_scores_and_lists m
LEFT JOIN roster_profiles r ON r.state = m.state AND r.session = m.session AND name = member_name
