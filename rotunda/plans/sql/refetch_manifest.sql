-- uses: stg_passed_bills, stg_sponsors, stg_summaries
WITH passed AS (
    SELECT DISTINCT state, session, bill_number FROM stg_passed_bills WHERE bill_number IS NOT NULL
)
SELECT *, 'sponsors' AS need, replace(bill_number, ' ', '') AS request_text, NULL::BIGINT AS attempts
FROM passed p
WHERE NOT EXISTS (
    SELECT 1 FROM stg_sponsors s
    WHERE s.state = p.state AND s.session = p.session
      AND replace(s.bill_number, ' ', '') = replace(p.bill_number, ' ', ''))
UNION ALL
SELECT *, 'summary', bill_number, (
    SELECT count(DISTINCT response_id) FROM summary_searches s
    WHERE s.state = p.state AND s.session = p.session AND search_text = p.bill_number)
FROM passed p
ANTI JOIN (SELECT * FROM stg_summaries WHERE ai_summary <> '') USING (state, session, bill_number)
