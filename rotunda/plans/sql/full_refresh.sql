-- uses: landed_responses, report_champions, report_passed_bills, report_influence
WITH stored AS (
    SELECT state, session, 'src_bills' AS table_name FROM src_bills
    UNION ALL SELECT state, session, 'src_legislators' FROM src_legislators
    UNION ALL SELECT state, session, 'stg_passed_bills' FROM stg_passed_bills
    UNION ALL SELECT state, session, 'stg_sponsors' FROM stg_sponsors
    UNION ALL SELECT state, session, 'stg_committee_members' FROM stg_committee_members
    UNION ALL SELECT state, session, 'stg_summaries' FROM stg_summaries
    UNION ALL SELECT state, session, 'report_champions' FROM report_champions
    UNION ALL SELECT state, session, 'report_passed_bills' FROM report_passed_bills
    UNION ALL SELECT state, session, 'report_influence' FROM report_influence
),
expected AS (
    SELECT DISTINCT state, session, unnest([
        'src_bills', 'src_legislators', 'stg_passed_bills', 'stg_sponsors', 'stg_committee_members',
        'stg_summaries', 'report_champions', 'report_passed_bills', 'report_influence']) AS table_name
    FROM landed_responses
)
SELECT state, session, table_name, count(stored.state) AS row_count
FROM expected LEFT JOIN stored USING (state, session, table_name)
GROUP BY ALL
