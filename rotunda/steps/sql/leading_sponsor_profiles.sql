-- uses: leading_sponsors, roster_profiles
SELECT s.*, r.* EXCLUDE (state, session, name, current_party)
FROM leading_sponsors s
LEFT JOIN roster_profiles r ON r.state = s.state AND r.session = s.session AND name = sponsor_name
