-- uses: usable_masterlists, listed_bills
WITH lists AS (
    SELECT state, session, fetched_at, response_id,
           lag(response_id) OVER (PARTITION BY state, session ORDER BY fetched_at, response_id) AS before
    FROM usable_masterlists
),
later AS (
    SELECT response_id, bill_id, max(status) AS status, max(last_action_date) AS day
    FROM listed_bills GROUP BY ALL
),
earlier AS (
    SELECT lists.response_id, bill_id, status, day FROM lists JOIN later ON later.response_id = before
)
SELECT response_id, bill_id, state, session, fetched_at,
       CASE WHEN e.bill_id IS NULL THEN 'added' WHEN l.bill_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       e.status AS old_status, l.status AS new_status, e.day AS old_date, l.day AS new_date
FROM later l FULL JOIN earlier e USING (response_id, bill_id) JOIN lists USING (response_id)
WHERE before IS NOT NULL
  AND (change <> 'changed' OR e.status IS DISTINCT FROM l.status OR e.day IS DISTINCT FROM l.day)
