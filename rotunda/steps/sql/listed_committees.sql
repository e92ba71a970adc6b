-- uses: paged_committees
SELECT * FROM paged_committees SEMI JOIN committee_allowlist USING (chamber, committee_name)
