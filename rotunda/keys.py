"""Key columns for each entity, and the ordering columns used to select the latest row."""

# Bill numbers and names recur across states and sessions, so every key starts with SCOPE_KEY.
SCOPE_KEY = ("state", "session")
BILL_KEY = (*SCOPE_KEY, "bill_key")
PERSON_KEY = (*SCOPE_KEY, "ocd_person_id")
CHAMBER_KEY = (*SCOPE_KEY, "chamber")

# Each ordering ends with a row ID to break ties between rows with the same timestamp.
FETCH_ORDER = ("fetched_at", "response_id")
VERSION_ORDER = ("seen_at", "version_id")
POSITION_ORDER = ("entered_at", "position_id")
