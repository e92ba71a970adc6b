WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY state, session, chamber, committee_name) AS size,
           EXISTS (SELECT 1 FROM committee_allowlist a
                   WHERE a.chamber = s.chamber AND a.committee_name = s.committee_name) AS is_listed
    FROM (SELECT DISTINCT * FROM committee_seats WHERE member_name IS NOT NULL) s
)
SELECT state, session, chamber, a.committee_name, b.committee_name AS other_committee,
       count(*) AS shared_members, count(*) / (a.size + b.size - count(*)) AS overlap,
       b.is_listed AS other_is_climate
FROM seats a JOIN seats b USING (state, session, chamber, member_name)
WHERE a.is_listed AND a.committee_name <> b.committee_name
GROUP BY state, session, chamber, a.committee_name, b.committee_name, a.size, b.size, b.is_listed
