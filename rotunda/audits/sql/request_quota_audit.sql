-- uses: landed_responses
WITH requests AS (
    SELECT DISTINCT source, response_id, state, fetched_at,
           if(source = 'summary_searches', 'summaries', 'legislature') AS provider
    FROM landed_responses
    WHERE source IN ('summary_searches', 'bill_batches', 'committee_pages')
),
loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY provider, state ORDER BY epoch_us(fetched_at)
        RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS in_second
    FROM requests
)
SELECT provider, state, fetched_at::DATE AS fetch_date, count(*) AS requests,
       max(in_second) AS peak_load,
       count(*) FILTER (in_second > if(provider = 'summaries', 5, 10)) AS over_quota
FROM loads
GROUP BY provider, state, fetch_date
