SELECT state, session, sponsor_name, party, count(*) AS sponsorship_rows,
       count(*) FILTER (is_primary) AS primary_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY state, session) AS session_share
FROM sponsorships
GROUP BY state, session, sponsor_name, party
