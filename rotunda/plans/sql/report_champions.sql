-- uses: leading_sponsor_profiles
SELECT * EXCLUDE (position) FROM leading_sponsor_profiles
