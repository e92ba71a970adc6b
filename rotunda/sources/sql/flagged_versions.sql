-- Each bill version once, with its key and the two filters' verdicts.
SELECT DISTINCT *, replace(number, ' ', '') AS bill_key,
       concat(title, '|', description) AS text,
       regexp_matches(concat(title, '|', description),
           'climate|environment|emission|energy|pollution|greenhouse|decarbonization|sustainability'
       ) AS is_climate,
       coalesce(status = 4, false) AS is_passed
FROM bill_versions
