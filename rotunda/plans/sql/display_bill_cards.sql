-- uses: report_passed_bills
SELECT state, session, bill_number,
       coalesce(bill_number, 'null') || ': ' || coalesce(title, 'null') AS heading,
       coalesce(nullif(last_action_date, ''), 'N/A') AS date_text,
       coalesce(nullif(ai_summary, ''), 'No summary available') AS summary_text
FROM report_passed_bills
