-- uses: full_refresh
SELECT table_name, sum(row_count)::BIGINT AS row_count FROM full_refresh GROUP BY ALL
