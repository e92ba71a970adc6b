"""An exact edit-distance join that avoids an all-pairs comparison.

Candidate pairs come from two published filters. If a string is split into k + 1 segments, k edits
leave at least one segment intact (Li et al., "Pass-Join", 2011). Strings within k edits become
equal after at most k deletions from each (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.operators.groups import dispatch_by_group_size
from rotunda.operators.joins import skew_join

# A segment shared by more strings than this is not selective enough to use as a blocking key.
HOT_SEGMENT_THRESHOLD = 256


def find_fuzzy_matches(
    queries: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    max_distance: int,
    crowded: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Match each ``query`` to every ``candidate`` with the same key within ``max_distance`` edits.

    Returns one row per pair with the key, both strings and their ``distance`` in code points.
    Strings are joined on a shared segment. Hot segments, such as those shared by more than
    ``crowded`` candidates, fall back to a join on deletion variants, which generates more rows per
    string but only pairs near-identical strings.
    """
    blocking_key = [*key_cols, "length", "piece", "fragment"]
    probes = _generate_probes(
        queries.select(*key_cols, "query").distinct(), key_cols, max_distance
    )
    segments = _pieces(
        candidates.select(*key_cols, "candidate").distinct(), max_distance
    )

    def join_on_segment(df: DataFrame) -> DataFrame:
        return skew_join(probes, df, blocking_key).select(
            *key_cols, "query", "candidate"
        )

    def join_on_deletion_variant(df: DataFrame) -> DataFrame:
        hot_probes = skew_join(
            probes, df.select(*blocking_key).distinct(), blocking_key, "left_semi"
        )
        # Force a sort-merge join: Spark's size estimates ignore the fan-out of deletion variants,
        # so it must not broadcast them.
        joined = skew_join(
            _generate_deletion_variants(hot_probes, key_cols, "query", max_distance),
            _generate_deletion_variants(df, key_cols, "candidate", max_distance).hint(
                "merge"
            ),
            [*key_cols, "remainder"],
        )
        return joined.select(*key_cols, "query", "candidate")

    pairs = dispatch_by_group_size(
        segments,
        blocking_key,
        join_on_segment,
        join_on_deletion_variant,
        F.count("*") > crowded,
    )
    scored_pairs = pairs.withColumn(
        "distance", F.levenshtein("query", "candidate", max_distance)
    )
    return scored_pairs.filter(F.col("distance") >= 0).distinct()


def _pieces(candidates: DataFrame, max_distance: int) -> DataFrame:
    segment_idx = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("piece")
    exploded = candidates.select(
        "*", F.length("candidate").alias("length"), segment_idx
    )
    return exploded.withColumn(
        "fragment", _extract_segment("candidate", max_distance, F.lit(0))
    )


def _generate_probes(
    queries: DataFrame, key_cols: Sequence[str], max_distance: int
) -> DataFrame:
    """Generate the query substrings that could be an intact segment of a matching candidate.

    At least one intact segment has no more edits before it than segments before it, and likewise
    after it. This bounds the segment's shift for each length difference.
    """
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        [length_diff, segment_idx, shift]
        for length_diff in offsets
        for segment_idx in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment_idx
        and abs(length_diff - shift) <= max_distance - segment_idx
    ]
    length_diff, segment_idx, shift = (F.col("place")[index] for index in range(3))
    exploded = queries.withColumn("place", F.explode(F.lit(alignments))).withColumns(
        {"length": F.length("query") - length_diff, "piece": segment_idx}
    )
    segment = _extract_segment("query", max_distance, shift).alias("fragment")
    return exploded.select(*key_cols, "query", "length", "piece", segment)


def _extract_segment(text_col: str, max_distance: int, shift: Column) -> Column:
    """Extract segment ``piece``, with bounds computed from ``length`` and offset by ``shift``."""
    start, end = (
        F.floor(F.col("length") * (F.col("piece") + n) / (max_distance + 1))
        for n in (0, 1)
    )
    return F.substr(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )


def _generate_deletion_variants(
    df: DataFrame, key_cols: Sequence[str], text_col: str, max_distance: int
) -> DataFrame:
    """Hash every variant with up to ``max_distance`` left-to-right deletions into ``remainder``."""
    variants = df.select(*key_cols, text_col).distinct()
    variants = variants.withColumns({"remainder": F.col(text_col), "cut": F.lit(1)})
    for _ in range(max_distance):
        # Deleting just past the end is a no-op, which preserves variants with fewer deletions.
        variants = variants.withColumn(
            "cut", F.explode(F.sequence("cut", F.length("remainder") + 1))
        )
        variants = variants.withColumn(
            "remainder", F.overlay("remainder", F.lit(""), "cut", 1)
        )
    return variants.select(
        *key_cols, text_col, F.xxhash64("remainder").alias("remainder")
    )
