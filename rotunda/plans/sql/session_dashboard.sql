-- uses: report_champions, report_passed_bills, report_influence
WITH served AS (
    SELECT state, session FROM report_passed_bills GROUP BY ALL ORDER BY count(*) DESC, state, session LIMIT 1
),
champions AS (
    SELECT 'champions' AS tab, row_number() OVER () AS position, * EXCLUDE (sort_key)
    FROM (SELECT -climate_bills_passed AS sort_key, * FROM report_champions NATURAL JOIN served
          ORDER BY ALL NULLS FIRST LIMIT 500)
),
bills AS (
    SELECT 'passed_bills' AS tab, row_number() OVER (
               ORDER BY last_action_date DESC NULLS LAST, bill_number NULLS FIRST, title NULLS FIRST,
                        ai_summary NULLS FIRST) AS position, *
    FROM report_passed_bills NATURAL JOIN served
    QUALIFY position <= 1000
),
influencers AS (
    SELECT 'influencers' AS tab, row_number() OVER () AS position, * EXCLUDE (sort_key)
    FROM (SELECT -climate_influence_score AS sort_key, * FROM report_influence NATURAL JOIN served
          ORDER BY ALL NULLS FIRST LIMIT 10)
)
SELECT tab, position::INT AS position, state, session, sponsor_name, climate_bills_passed, bill_number,
       title, last_action_date, ai_summary, member_name, climate_influence_score, climate_committees,
       party, district, chamber, gender, email, birth_date, image, district_address, district_voice
FROM (FROM champions UNION ALL BY NAME FROM bills UNION ALL BY NAME FROM influencers)
