SELECT 'masterlist_responses' AS source, * FROM masterlist_responses
UNION ALL BY NAME SELECT 'roster_files' AS source, * FROM roster_files
UNION ALL BY NAME SELECT 'committee_pages' AS source, * FROM committee_pages
UNION ALL BY NAME SELECT 'bill_batches' AS source, * FROM bill_batches
UNION ALL BY NAME SELECT 'summary_searches' AS source, * FROM summary_searches
