"""Parse paginated responses listing a chamber's committees and members. Pages start at 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.keys import CHAMBER_KEY
from rotunda.operators.screening import REJECT_REASON, is_rejected
from rotunda.sources.responses import with_payload

SOURCE = "committee_pages"
COMMITTEE_KEY = ("chamber", "committee_name")
SEAT_ORDER = ("page", "committee_position", "seat_position")

_PAYLOAD_SCHEMA = """
    results: array<struct<
        name: string,
        memberships: array<struct<role: string, person: struct<name: string>>>>>,
    pagination: struct<max_page: int>"""


def parse_pages(responses: DataFrame) -> DataFrame:
    """Validate the pages and add ``committees``, ``max_page`` and ``kind`` (failed, empty or good)."""
    committees = F.col("payload.results")
    kind = F.when(is_rejected(), "failed").when(F.array_size(committees) > 0, "good")
    columns = {
        "committees": committees,
        "max_page": F.col("payload.pagination.max_page"),
        "kind": kind.otherwise("empty"),
    }
    return (
        with_payload(responses, SOURCE, _PAYLOAD_SCHEMA)
        .withColumns(columns)
        .drop("payload")
    )


def find_pagination_stops(pages: DataFrame) -> DataFrame:
    """Return the ``stop_page`` and ``stop_reason`` at which pagination ends for each chamber.

    ``pages`` must have one parsed response per page. Page 1 and the page after each good page are
    expected, and pagination stops at the lowest expected page that is missing, failed or empty.
    This formulation needs only aggregations, so no single task processes all pages of a chamber.
    """
    pages = pages.select(*CHAMBER_KEY, "page", "kind")
    page = F.col("page").cast("bigint")
    expected_page = F.when((F.col("kind") == "good") & (page >= 1), page + 1).otherwise(
        1
    )
    candidate_pages = F.stack(
        F.lit(2), page, "kind", expected_page, F.lit(None).cast("string")
    )
    page_kinds = (
        pages.select(*CHAMBER_KEY, candidate_pages.alias("page", "kind"))
        .groupBy(*CHAMBER_KEY, "page")
        .agg(F.coalesce(F.max("kind"), F.lit("missing")).alias("kind"))
    )
    return (
        page_kinds.filter((F.col("page") >= 1) & (F.col("kind") != "good"))
        .groupBy(*CHAMBER_KEY)
        .agg(
            F.min("page").cast("int").alias("stop_page"),
            F.min_by("kind", "page").alias("stop_reason"),
        )
    )


def explode_committees(pages: DataFrame) -> DataFrame:
    """Return one row per committee on each parsed page, with ``memberships`` still nested."""
    page_key = [*CHAMBER_KEY, "page"]
    return pages.select(
        *page_key, F.posexplode("committees").alias("index", "committee")
    ).select(
        *page_key,
        (F.col("index") + 1).alias("committee_position"),
        F.col("committee.name").alias("committee_name"),
        "committee.memberships",
    )


def explode_seats(committees: DataFrame) -> DataFrame:
    """Return one validated row per seat. A null person is rejected, but a null name is allowed."""
    committee_cols = [name for name in committees.columns if name != "memberships"]
    return committees.select(
        *committee_cols, F.posexplode("memberships").alias("index", "seat")
    ).select(
        *committee_cols,
        (F.col("index") + 1).alias("seat_position"),
        F.col("seat.person.name").alias("member_name"),
        F.col("seat.role").alias("seat_role"),
        F.when(F.col("seat.person").isNull(), "no_person").alias(REJECT_REASON),
    )


def filter_by_allowlist(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Keep rows whose chamber and committee name exactly match an allowlist entry."""
    return df.join(allowlist, list(COMMITTEE_KEY), "left_semi").select(*df.columns)


def with_listed_flag(df: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add a non-null ``is_listed`` flag indicating whether the committee is on the allowlist."""
    listed_df = allowlist.select(*COMMITTEE_KEY, F.lit(True).alias("is_listed"))
    is_listed = F.col("is_listed").isNotNull().alias("is_listed")
    return df.join(listed_df, list(COMMITTEE_KEY), "left").select(
        *df.columns, is_listed
    )
