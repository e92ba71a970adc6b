-- uses: request_batches
SELECT state, session, batch_id, list(bill_key ORDER BY bill_key) AS identifiers
FROM request_batches
GROUP BY ALL
