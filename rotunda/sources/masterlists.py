"""Parse master lists: JSON responses that each hold every bill of a session.

``{"masterlist": {"session": {metadata}, "0": {bill}, "1": {bill}, ...}}``
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import status_code
from rotunda.functions.json_text import STRICT_JSON_OPTIONS, parse_once
from rotunda.keys import FETCH_ORDER, SCOPE_KEY
from rotunda.operators.joins import MAX_BROADCAST_KEYS, skew_join, bloom_prefilter
from rotunda.operators.screening import REJECT_REASON, is_rejected
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.responses import (
    failure_reason,
    get_current_and_failed,
    is_success_status,
    with_payload,
)

SOURCE = "masterlist_responses"

BILL_FIELDS = (
    "bill_id",
    "number",
    "title",
    "description",
    "status",
    "last_action",
    "last_action_date",
)
# The fields that describe the session rather than a bill.
SESSION_FIELDS = (
    "session_id",
    "state_id",
    "year_start",
    "year_end",
    "prefile",
    "sine_die",
    "prior",
    "special",
    "session_tag",
    "session_title",
    "session_name",
)

# Lists with more entries than this are split into chunks and parsed by several tasks.
ENTRIES_PER_CHUNK = 1000

_RESPONSE_COLUMNS = (*SCOPE_KEY, *FETCH_ORDER, REJECT_REASON)

Decoder = Callable[[Column], Column]


def parse_masterlists(responses: DataFrame) -> DataFrame:
    """Validate the responses and add ``entries``, a map from each entry's key to its JSON string.

    Entries remain strings at this stage, so those of a superseded list are never parsed.
    """
    parsed = with_payload(responses, SOURCE, "masterlist: map<string, string>")
    entries = F.col("payload.masterlist")
    columns = {
        "entries": entries,
        REJECT_REASON: failure_reason(SOURCE, entries.isNotNull()),
    }
    return parsed.withColumns(columns).drop("payload")


def get_current_lists(responses: DataFrame, content_col: str = "entries") -> DataFrame:
    """Return each session's latest valid list, plus the deduplicated failed responses.

    ``content_col`` is the column to keep: ``entries`` or ``body``. Only a session's latest
    successful response is parsed. Earlier ones are parsed, and their malformed bodies reported,
    only as a fallback when the latest is invalid.
    """
    status_cols = {REJECT_REASON: failure_reason(SOURCE, F.lit(True))}
    status_cols["body"] = F.when(is_success_status(SOURCE), F.col("body"))
    latest_df = parse_masterlists(
        get_current_and_failed(responses.withColumns(status_cols))
    )
    scratch = Warehouse(responses.sparkSession)
    columns = [*_RESPONSE_COLUMNS, content_col]
    staged_files = scratch.write_screened("lists", latest_df.select(*columns))
    valid_df, failed_df = map(scratch.load, staged_files)

    malformed_df = failed_df.filter(F.col(REJECT_REASON) == "bad_body")
    malformed_df = malformed_df.select(*SCOPE_KEY, F.col("response_id").alias("tried"))
    earlier_df = responses.filter(is_success_status(SOURCE))
    if staged_files[1].row_count <= MAX_BROADCAST_KEYS:
        malformed_df = F.broadcast(malformed_df)
    else:
        earlier_df = bloom_prefilter(earlier_df, malformed_df, SCOPE_KEY)
    earlier_df = skew_join(earlier_df, malformed_df, SCOPE_KEY).filter(
        F.col("response_id") != F.col("tried")
    )
    fallback_df = get_current_and_failed(parse_masterlists(earlier_df)).select(*columns)
    return fallback_df.union(failed_df).unionByName(valid_df, allowMissingColumns=True)


def parse_entry_fields(entry: Column) -> Column:
    """Parse an entry into a map of strings, so that unknown fields are preserved."""
    return F.from_json(entry, "map<string, string>", STRICT_JSON_OPTIONS)


def bill_count() -> Column:
    """Count the ``entries`` that are bills, i.e. those with a ``bill_id``."""
    bills = F.map_filter(
        "entries", lambda _, entry: parse_entry_fields(entry)["bill_id"].isNotNull()
    )
    return F.coalesce(F.array_size(F.map_keys(bills)), F.lit(0)).cast("bigint")


def bill_columns(fields: Column, decode: Decoder = lambda text: text) -> list[Column]:
    """Return a bill's known fields as typed columns, and unknown ones as the ``other_fields`` map.

    ``decode`` is applied to the string value of each known field before casting.
    """
    known_fields = {name: decode(fields[name]) for name in BILL_FIELDS}
    known_fields["bill_id"] = known_fields["bill_id"].try_cast("bigint")
    known_fields["status"] = status_code(known_fields["status"])
    other_fields = F.map_filter(
        fields, lambda name, _: ~name.isin(*BILL_FIELDS, *SESSION_FIELDS)
    )
    return [
        *(value.alias(name) for name, value in known_fields.items()),
        other_fields.alias("other_fields"),
    ]


def explode_entries(masterlists: DataFrame) -> DataFrame:
    """Return one row per master list entry, with its parsed ``fields``. An empty list keeps one row.

    Entries are rebalanced across tasks and then parsed one at a time, so a long list causes no
    straggler task and needs little more memory than its raw JSON.
    """
    indexed_entry = F.posexplode_outer(F.map_values("entries")).alias("place", "entry")
    entries = masterlists.select(*_RESPONSE_COLUMNS, indexed_entry)
    entries = entries.withColumn("place", F.floor(F.col("place") / ENTRIES_PER_CHUNK))
    entries = entries.hint("rebalance", "response_id", "place").drop("place")
    return entries.withColumn("fields", parse_once(parse_entry_fields(F.col("entry"))))


def explode_bills(masterlists: DataFrame) -> DataFrame:
    """Explode the entries into the bill schema. Rows that are not bills have a null ``bill_id``."""
    return explode_entries(masterlists).select(
        *_RESPONSE_COLUMNS, *bill_columns(F.col("fields"))
    )


def extract_validated_bills(masterlists: DataFrame) -> DataFrame:
    """Return the bills in the parsed lists, and one rejected row per failed list."""
    return explode_bills(masterlists).filter(
        F.col("bill_id").isNotNull() | is_rejected()
    )


def source_bills(responses: DataFrame) -> DataFrame:
    """Return validated bills from each session's latest valid list. Failed fetches never replace it."""
    return extract_validated_bills(get_current_lists(responses))
