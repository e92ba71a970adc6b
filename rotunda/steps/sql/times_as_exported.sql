-- uses: export_bill_records_json
SELECT version_id, seen_at, loaded_at FROM export_bill_records_json
