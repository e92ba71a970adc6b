SELECT state, count(*) AS n FROM sponsorships GROUP BY ALL
