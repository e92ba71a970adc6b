"""Data quality checks on the archive. Failures are counted and never raise an exception."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import STATUSES, bill_key
from rotunda.functions.json_text import to_json_record
from rotunda.functions.times import calendar_date
from rotunda.keys import BILL_KEY, PERSON_KEY, SCOPE_KEY
from rotunda.operators.joins import skew_join, bloom_prefilter
from rotunda.operators.ranking import deduplicate
from rotunda.sinks.scratch import materialize
from rotunda.sources.archive import with_bill_key

CHECKS = {
    "bill_versions": ("bill_id_null", "status_invalid", "date_invalid"),
    "sponsorships": (
        "sponsorship_copy",
        "sponsorship_without_bill",
        "sponsor_not_in_roster",
    ),
    "legislators": ("name_repeated",),
    "committee_seats": ("member_not_in_roster",),
}


def find_failing_rows(archive: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per failing row and ``check_name``, with the source row as JSON in ``record``.

    Duplicate sponsorships are listed once; ``failed_rows`` is the number of rows represented.
    """
    checked_tables = {
        "bill_versions": _check_bills(archive),
        "sponsorships": _check_sponsorships(archive),
        "legislators": _check_legislators(archive),
        "committee_seats": _check_seats(archive),
    }
    failures = []
    for table, df in checked_tables.items():
        stack_args = chain(
            *((F.lit(name), F.col(name).cast("bigint")) for name in CHECKS[table])
        )
        unpivoted = F.stack(F.lit(len(CHECKS[table])), *stack_args).alias(
            "check_name", "failed_rows"
        )
        failed_df = df.select("*", unpivoted).filter(F.col("failed_rows") > 0)
        record = to_json_record(failed_df, archive[table].columns).alias("record")
        failures.append(
            failed_df.select(*SCOPE_KEY, "check_name", "failed_rows", record)
        )
    return reduce(DataFrame.union, failures)


def summarize_check_results(
    archive: Mapping[str, DataFrame], failures: DataFrame
) -> DataFrame:
    """Count checked and failed rows per state and check."""
    row_counts = [
        archive[table]
        .groupBy("state")
        .agg(F.count("*").alias("checked_rows"))
        .withColumn("check_name", F.explode(F.lit(list(check_names))))
        for table, check_names in CHECKS.items()
    ]
    key = ["state", "check_name"]
    failure_counts = failures.groupBy(*key).agg(
        F.sum("failed_rows").alias("failed_rows")
    )
    results = (
        reduce(DataFrame.union, row_counts)
        .join(failure_counts, key, "left")
        .na.fill({"failed_rows": 0})
    )
    return results.withColumn("passed", F.col("failed_rows") == 0)


def _check_bills(archive: Mapping[str, DataFrame]) -> DataFrame:
    action_date = F.col("last_action_date")
    return archive["bill_versions"].withColumns(
        {
            "bill_id_null": F.col("bill_id").isNull(),
            "status_invalid": ~F.col("status").isin(*STATUSES).eqNullSafe(True),
            "date_invalid": action_date.isNotNull()
            & calendar_date(action_date).isNull(),
        }
    )


def _check_sponsorships(archive: Mapping[str, DataFrame]) -> DataFrame:
    """Check only the key columns of this largest table, then fetch full rows for the failures."""
    sponsorships = archive["sponsorships"]
    row_id = ["sponsorship_id"]
    counts = sponsorships.groupBy(
        *row_id, *PERSON_KEY, bill_key("bill_number").alias("bill_key")
    ).count()
    counts = _count_matches(
        counts, with_bill_key(archive["bill_versions"], "number"), BILL_KEY, "versions"
    )
    counts = _count_matches(counts, archive["legislators"], PERSON_KEY, "roster_rows")
    failed_keys = counts.filter("count > 1 OR versions = 0 OR roster_rows = 0")
    failed_keys = materialize(
        failed_keys.select(*row_id, "count", "versions", "roster_rows")
    )
    full_rows = deduplicate(bloom_prefilter(sponsorships, failed_keys, row_id), row_id)
    return full_rows.join(failed_keys, row_id).withColumns(
        {
            "sponsorship_copy": F.col("count") - 1,
            "sponsorship_without_bill": F.when(F.col("versions") == 0, F.col("count")),
            "sponsor_not_in_roster": F.when(F.col("roster_rows") == 0, F.col("count")),
        }
    )


def _check_legislators(archive: Mapping[str, DataFrame]) -> DataFrame:
    df = _count_roster_name_matches(archive["legislators"], F.col("name"), archive)
    return df.withColumn("name_repeated", F.col("namesakes") > 1)


def _check_seats(archive: Mapping[str, DataFrame]) -> DataFrame:
    df = _count_roster_name_matches(
        archive["committee_seats"], F.col("member_name"), archive
    )
    return df.withColumn("member_not_in_roster", F.col("namesakes") == 0)


def _count_roster_name_matches(
    df: DataFrame, name_col: Column, archive: Mapping[str, DataFrame]
) -> DataFrame:
    named_df = df.withColumn("name", name_col)
    return _count_matches(
        named_df, archive["legislators"], [*SCOPE_KEY, "name"], "namesakes"
    )


def _count_matches(
    df: DataFrame, reference_df: DataFrame, join_key: Sequence[str], output_col: str
) -> DataFrame:
    counts = reference_df.groupBy(*join_key).agg(F.count("*").alias(output_col))
    return skew_join(df, counts, join_key, "left").na.fill({output_col: 0})
