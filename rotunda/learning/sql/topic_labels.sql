-- uses: current_bills, current_positions
SELECT state, session, bill_key,
       CASE WHEN judged_climate IS NULL THEN 'unlabelled' WHEN session < '2023' THEN 'train'
            ELSE 'test' END AS split,
       judged_climate AS label
FROM current_bills LEFT JOIN current_positions USING (state, session, bill_key)
