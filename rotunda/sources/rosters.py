"""Parse rosters: nightly CSV files of a session's members, each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.functions.csv_text import csv_cells, parse_csv_header, split_csv_records
from rotunda.functions.display import repair_image_url
from rotunda.keys import FETCH_ORDER, SCOPE_KEY
from rotunda.operators.screening import REJECT_REASON, is_rejected
from rotunda.settings import IMAGE_HOST
from rotunda.sources.responses import failure_reason, get_current_and_failed

SOURCE = "roster_files"

MEMBER_COLUMNS = (
    "id",
    "name",
    "current_party",
    "current_district",
    "current_chamber",
    "gender",
    "email",
    "birth_date",
    "image",
    "district_address",
    "district_voice",
)
# Cell values parsed as null. These match the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def screen_rosters(files: DataFrame) -> DataFrame:
    """Validate roster files. A valid file's first line is a header with a ``name`` column."""
    has_name_column = F.array_contains(parse_csv_header(F.col("body")), "name")
    return files.withColumn(REJECT_REASON, failure_reason(SOURCE, has_name_column))


def explode_members(validated_files: DataFrame) -> DataFrame:
    """Return one row per record of each valid file, and one rejected row per failed file.

    Cells are looked up by header name and kept as untrimmed strings. Missing columns are null,
    and unknown columns are collected in the ``other_columns`` map.
    """
    response_columns = [*SCOPE_KEY, *FETCH_ORDER, REJECT_REASON]
    files = validated_files.select(
        *response_columns, F.when(~is_rejected(), F.col("body")).alias("body")
    )
    # Resolve column indices once per file rather than once per record.
    known_names = F.lit(list(MEMBER_COLUMNS))
    unknown_names = F.array_except("header", known_names)
    layout = {
        "known_at": _header_indices(known_names),
        "unknown": unknown_names,
        "unknown_at": _header_indices(unknown_names),
    }
    records = (
        files.withColumn("header", parse_csv_header(F.col("body")))
        .withColumns(layout)
        .select(
            "*",
            F.posexplode_outer(split_csv_records(F.col("body"))).alias(
                "line", "record"
            ),
        )
        .where((F.col("line") > 0) | is_rejected())
        .withColumn("cells", csv_cells(F.col("record")))
    )
    member_columns = [
        _cell_value(F.col("known_at")[i]).alias(name)
        for i, name in enumerate(MEMBER_COLUMNS)
    ]
    other_columns = F.map_from_arrays("unknown", F.transform("unknown_at", _cell_value))
    return records.select(
        *response_columns, *member_columns, other_columns.alias("other_columns")
    )


def source_legislators(files: DataFrame, image_host: str = IMAGE_HOST) -> DataFrame:
    """Return validated members of each session's latest valid roster, with repaired image URLs."""
    return repair_images(
        explode_members(get_current_and_failed(screen_rosters(files))), image_host
    )


def repair_images(members: DataFrame, image_host: str = IMAGE_HOST) -> DataFrame:
    """Repair the URLs in the ``image`` column, if present."""
    if "image" not in members.columns:
        return members
    return members.withColumn("image", repair_image_url(F.col("image"), image_host))


def _header_indices(names: Column) -> Column:
    """Return each name's zero-based index in ``header``, or -1 if it is missing."""
    return F.transform(
        names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )


def _cell_value(index: Column) -> Column:
    text = F.get("cells", index)
    return F.when(~text.isin(*NULL_TOKENS), text)
