"""Input audits: landed data, its quality issues, and their impact on the reports."""
