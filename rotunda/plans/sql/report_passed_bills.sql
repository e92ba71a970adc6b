-- uses: stg_passed_bills, stg_summaries
SELECT state, session, bill_number, title, last_action_date, ai_summary
FROM stg_passed_bills LEFT JOIN stg_summaries USING (state, session, bill_number)
