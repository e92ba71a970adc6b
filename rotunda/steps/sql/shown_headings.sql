-- uses: src_bills
SELECT state, session, coalesce(number, 'null') || ': ' || coalesce(title, 'null') AS heading
FROM src_bills
