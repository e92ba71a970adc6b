"""Tables that persist across refreshes: upserts, change feeds, validity periods and backfills."""
