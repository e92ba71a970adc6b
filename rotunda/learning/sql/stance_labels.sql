-- uses: current_bills, current_positions
WITH labelled AS (
    SELECT *, CASE stance WHEN 'support' THEN true WHEN 'oppose' THEN false END AS label
    FROM current_bills LEFT JOIN current_positions USING (state, session, bill_key)
    WHERE is_climate
)
SELECT state, session, bill_key,
       CASE WHEN label IS NULL THEN 'unlabelled' WHEN session < '2023' THEN 'train'
            ELSE 'test' END AS split,
       label
FROM labelled
