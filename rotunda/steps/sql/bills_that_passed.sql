-- uses: src_bills
SELECT * FROM src_bills WHERE status = 4
