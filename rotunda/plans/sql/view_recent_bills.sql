-- uses: report_passed_bills
SELECT row_number() OVER (
           ORDER BY last_action_date DESC NULLS LAST, state, session, bill_number NULLS FIRST,
                    title NULLS FIRST, ai_summary NULLS FIRST)::INT AS position, *
FROM report_passed_bills
QUALIFY position <= 1000
