"""Line deduplication with a log-template tree.

As in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree", 2017, tokens with
digits are masked, and a line is routed to a leaf by its token count and its leading tokens.
Within a leaf, lines that match in enough positions form a template whose other positions are
variable. Templates are inferred in two passes so that the result is independent of input order:

1. A line's constant positions are those whose tokens are most frequent in its leaf, and lines
   with the same constants form a template. This resolves most lines without pairwise comparison.
2. A line whose template does not recur is reassigned to the template of a matching line, called
   its *host*. Recurring hosts are preferred, then those with the highest centrality. This repeats
   until no remaining non-recurring line matches a recurring one.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.llm.arrays import (
    to_list_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    sort_pairs,
)
from rotunda.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    materialize_and_clean_up,
    select_keyed_texts,
    map_texts,
    temp_column_name,
)
from rotunda.llm.tallies import Entries, apply_with_totals, plan_batches
from rotunda.llm.words import WHITESPACE_TRANSLATION_TABLE, scan_words
from rotunda.operators.joins import skew_join, bloom_prefilter
from rotunda.sinks.scratch import materialize

WILDCARD = "<*>"

_WILDCARD_HASH = 0
_PARTS_PER_COUNTER = 4
_TILE_LINES = 2_000
_HOST_RANKING_COLUMNS = ("recurs", "centrality", "tokens")


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and for treating a template as recurring.

    Matching lines must have the same token count and the same first ``leading_tokens`` tokens.
    Overall, at least ``min_percent`` percent of their tokens must match, and at least
    ``min_tokens`` (all tokens, for shorter lines). A template is recurring if it appears in at
    least ``min_documents`` documents. Lines longer than ``long_tokens`` are unlikely to match by
    chance, so they only need ``min_documents_if_long``.
    """

    leading_tokens: int = 2
    min_percent: int = 60
    min_tokens: int = 4
    min_documents: int = 5
    long_tokens: int = 50
    min_documents_if_long: int = 2


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Find the lines of ``docs`` (``doc_id``, ``text``) whose template recurs across documents.

    Returns ``doc_key``, the zero-based ``line`` number, the ``template`` id, its ``variables`` as
    token positions, its ``n_documents``, and ``is_first``, which marks the template's first
    document by ``doc_id``. Lines are split on line feeds, and blank lines are ignored. Duplicate
    rows count as one document.
    """
    return materialize_and_clean_up(
        docs.sparkSession, partial(_compute_recurring_lines, docs, rules)
    )


def drop_recurring_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = True,
    report_as: str = "dropped_lines",
) -> DataFrame:
    """Remove recurring lines from ``text`` and list their line numbers in column ``report_as``.

    With ``keep_first``, each template is kept in the first document that contains it, so heavily
    duplicated text is not removed entirely. Null ids sort first, and ties are broken by text hash.
    All rows and other columns are preserved, except that an existing ``report_as`` column is
    overwritten. Null text stays null, text with every line removed becomes empty, and duplicate
    rows get identical results.
    """
    key_col = temp_column_name()
    dropped_col = temp_column_name()
    recurring = find_recurring_lines(docs, rules).filter(
        ~(F.col("is_first") & keep_first)
    )
    per_doc = recurring.groupBy(F.col("doc_key").alias(key_col))
    per_doc = per_doc.agg(F.sort_array(F.collect_set("line")).alias(dropped_col))
    joined = skew_join(docs.withColumn(key_col, doc_key()), per_doc, [key_col], "left")

    def remove_dropped_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped_col)
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    # Bind the split to a lambda argument so it runs once, not per line, even if Spark inlines it.
    cleaned = F.transform(F.array(F.split("text", "\n")), remove_dropped_lines)[0]
    text = F.when(F.col(dropped_col).isNotNull(), cleaned).otherwise(F.col("text"))
    updates = {"text": text, report_as: F.coalesce(dropped_col, F.array())}
    return joined.withColumns(updates).drop(key_col, dropped_col)


def list_templates(docs: DataFrame, recurring_lines: DataFrame) -> DataFrame:
    """Summarize ``find_recurring_lines`` output as ``template``, ``n_documents``, ``pattern``."""

    def mask_variable(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("variables", position), WILDCARD).otherwise(
            token
        )

    template_cols = ["template", "n_documents", "variables"]
    examples = (
        recurring_lines.filter("is_first")
        .groupBy("doc_key", *template_cols)
        .agg(F.min("line").alias("line"))
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct(*template_cols, "line")).alias("examples"))
    )
    texts = skew_join(select_keyed_texts(docs), examples, ["doc_key"])
    lines = texts.withColumn("lines", F.split("text", "\n")).select(
        "lines", F.inline("examples")
    )
    tokens = F.regexp_extract_all(F.col("lines")[F.col("line")], F.lit(r"\S+"), 0)
    pattern = F.array_join(F.transform(tokens, mask_variable), " ").alias("pattern")
    return lines.select("template", "n_documents", pattern).distinct()


def _compute_recurring_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    schema = f"doc_key {DOC_KEY_TYPE}, line int, leaf bigint, tokens array<int>, masked array<int>"
    parsed = map_texts(
        select_keyed_texts(docs), partial(_tokenize_lines, rules), schema
    )
    min_docs_if_long = min(rules.min_documents, rules.min_documents_if_long)
    min_docs = F.when(F.size("tokens") > rules.long_tokens, min_docs_if_long).otherwise(
        rules.min_documents
    )
    shape = F.xxhash64("leaf", "tokens")
    lines = materialize(parsed.withColumns({"shape": shape, "quorum": min_docs}))
    shapes = _merge_unmatched_shapes(_infer_shape_templates(lines, rules), lines)
    labeled = skew_join(lines, shapes, ["shape"], "left").select(
        "doc_key",
        "line",
        "quorum",
        F.coalesce("template", "shape").alias("template"),
        F.coalesce("variables", "masked").alias("variables"),
    )
    frequent = labeled.groupBy("template", "quorum").count().filter("count >= quorum")
    candidates = materialize(
        skew_join(labeled, materialize(frequent), ["template"], "left_semi").distinct()
    )
    doc_counts = candidates.select("template", "doc_key").distinct().groupBy("template")
    doc_counts = doc_counts.agg(
        F.count("*").alias("n_documents"), F.min("doc_key").alias("first")
    )
    recurring = (
        skew_join(candidates, doc_counts, ["template"])
        .filter("n_documents >= quorum")
        .drop("quorum")
    )
    return recurring.withColumn("is_first", F.col("doc_key") == F.col("first")).drop(
        "first"
    )


def _tokenize_lines(rules: TemplateRules, docs: pa.RecordBatch) -> dict:
    """Return the leaf, token hashes and masked positions of each non-blank line."""
    words = scan_words(docs["text"], WHITESPACE_TRANSLATION_TABLE)
    line_ends = np.flatnonzero(words.raw == ord("\n"))
    lines_per_text = np.diff(np.searchsorted(line_ends, words.text_starts))
    sizes = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    is_non_blank, sizes = sizes > 0, sizes[sizes > 0]

    is_masked = np.zeros(len(words.starts), bool)
    digit_offsets = np.flatnonzero(words.raw - ord("0") < 10)
    is_masked[np.searchsorted(words.starts, digit_offsets, "right") - 1] = True
    # A line with digits in every token is data, so leave it unmasked to match only exact copies.
    is_masked &= np.repeat(row_sums(is_masked, sizes) < sizes, sizes)
    hashes = (words.hashes() | 1) * ~is_masked
    starts = lengths_to_offsets(sizes)[:-1]
    leaf = mix64(sizes.astype(np.uint64))
    for level in range(rules.leading_tokens):
        leaf = mix64(leaf + hashes[starts + np.minimum(level, sizes - 1)])
    n_masked = row_sums(is_masked, sizes)
    masked_positions = np.flatnonzero(is_masked) - np.repeat(starts, n_masked)
    return {
        "doc_key": docs["doc_key"].take(
            parent_row_indices(lines_per_text)[is_non_blank]
        ),
        "line": concat_ranges(0, lines_per_text)[is_non_blank],
        "leaf": leaf.view(np.int64),
        "tokens": to_list_array(hashes.astype(np.int32), sizes),
        "masked": to_list_array(masked_positions.astype(np.int32), n_masked),
    }


def _infer_shape_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Infer ``template`` and ``variables`` for each distinct line that could match another."""
    is_mixed = (F.count("*") >= F.min("quorum")) & (F.min("shape") != F.max("shape"))
    mixed_leaves = (
        lines.groupBy("leaf")
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
        .select("leaf")
    )
    mixed_leaves = materialize(mixed_leaves)
    # Most lines are the only one in their leaf, so prefilter to avoid shuffling their tokens.
    prefiltered = bloom_prefilter(lines, mixed_leaves, ["leaf"])
    shapes = skew_join(prefiltered, mixed_leaves, ["leaf"]).select(
        "leaf", "shape", "tokens"
    )
    batched = _assign_batches(
        materialize(shapes.distinct().withColumn("size", F.size("tokens")))
    )
    schema = (
        "leaf bigint, shape bigint, tokens array<int>, kept array<int>, "
        "needed bigint, centrality bigint"
    )
    infer_templates = partial(_infer_batch_templates, rules)
    templates = apply_with_totals(
        batched, _build_token_entries, infer_templates, schema, F.col("n_parts") > 1
    )
    variables = F.array_compact(
        F.transform("kept", lambda token, i: F.when(token == _WILDCARD_HASH, i))
    )
    template_cols = {"template": F.xxhash64("leaf", "kept"), "variables": variables}
    return materialize(templates.withColumns(template_cols).drop("kept"))


def _assign_batches(shapes: DataFrame) -> DataFrame:
    """Hash-partition leaves into balanced batches, splitting oversized leaves into ``n_parts``."""
    n_batches, batch_tokens = plan_batches(shapes)
    part_counts = shapes.groupBy("leaf").agg(
        F.ceil(F.sum("size") / batch_tokens).alias("n_parts")
    )
    part_hash = F.xxhash64("leaf", F.pmod("shape", "n_parts"))
    batch = F.pmod(part_hash, F.lit(n_batches))
    return skew_join(shapes, materialize(part_counts), ["leaf"]).withColumn(
        "batch", batch
    )


def _build_token_entries(shapes: pa.Table) -> Entries:
    """Emit a count of 1 per token, keyed by a hash of the token, its position and its leaf."""
    tokens, sizes = from_list_array(shapes["tokens"])
    leaf, n_parts = (
        np.repeat(shapes[name].to_numpy(), sizes) for name in ("leaf", "n_parts")
    )
    positional_tokens = concat_ranges(0, sizes) << 32 | tokens.view(np.uint32)
    keys = leaf + mix64(positional_tokens.view(np.uint64)).view(np.int64)
    counters = leaf + keys % (n_parts // _PARTS_PER_COUNTER + 1)
    return Entries(keys, np.ones((len(keys), 1), np.int64), counters)


def _infer_batch_templates(
    rules: TemplateRules, shapes: pa.Table, totals: np.ndarray
) -> pa.Table:
    """Keep each line's ``needed`` most frequent tokens, including ties, and mask the rest."""
    tokens, sizes = from_list_array(shapes["tokens"])
    line_idx = parent_row_indices(sizes)
    token_counts = totals[:, 0]
    min_matches = np.maximum(
        -(-sizes.astype(int) * rules.min_percent // 100), rules.min_tokens
    )
    cutoff = sort_pairs(line_idx, token_counts)[1][
        np.cumsum(sizes) - np.clip(min_matches, 1, sizes)
    ]
    template_tokens = to_list_array(
        np.where(token_counts >= cutoff[line_idx], tokens, _WILDCARD_HASH), sizes
    )
    new_cols = {
        "kept": template_tokens,
        "needed": min_matches,
        "centrality": row_sums(token_counts, sizes),
    }
    templates = pa.table(
        {name: shapes[name] for name in ("leaf", "shape", "tokens")} | new_cols
    )
    # The excluded lines share too few tokens to match anything but their exact duplicates.
    return templates.filter((cutoff > 1) & (min_matches < sizes))


def _merge_unmatched_shapes(shapes: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge non-recurring shapes into host templates.

    Returns the final ``template`` and ``variables`` of each ``shape``.
    """
    prefiltered = bloom_prefilter(
        lines.select("shape", "quorum", "doc_key"), shapes, ["shape"]
    )
    prefiltered = materialize(prefiltered)

    def flag_recurring(subset: DataFrame) -> DataFrame:
        occurrences = skew_join(
            prefiltered, subset.select("shape", "template"), ["shape"]
        )
        per_template = (
            occurrences.select("template", "quorum", "doc_key")
            .distinct()
            .groupBy("template")
        )
        per_template = per_template.agg(
            (F.count("*") >= F.min("quorum")).alias("enough")
        )
        joined = skew_join(subset, per_template, ["template"])
        return materialize(
            joined.withColumn("recurs", F.expr("recurs OR enough")).drop("enough")
        )

    shapes = flag_recurring(shapes.withColumn("recurs", F.lit(False)))
    if (unmatched := shapes.filter("NOT recurs")).isEmpty():
        return shapes.select("shape", "template", "variables")
    resolved = [shapes.filter("recurs")]
    reassigned = flag_recurring(_assign_to_host_templates(unmatched, shapes))
    while True:
        hosts = reassigned.filter("recurs")
        unmatched = reassigned.filter("NOT recurs")
        if skew_join(
            unmatched, hosts.select("leaf").distinct(), ["leaf"], "left_semi"
        ).isEmpty():
            break
        resolved.append(hosts)
        reassigned = _assign_to_host_templates(unmatched, hosts)
    shapes = reduce(DataFrame.unionByName, resolved, reassigned)
    positions = shapes.select(
        "template", F.explode_outer("variables").alias("at")
    ).groupBy("template")
    variables = positions.agg(F.sort_array(F.collect_set("at")).alias("variables"))
    return materialize(
        skew_join(shapes.select("shape", "template"), variables, ["template"])
    )


def _assign_to_host_templates(unmatched: DataFrame, hosts: DataFrame) -> DataFrame:
    """Assign each ``unmatched`` shape to the template of its top-ranked matching host, if any."""
    host = F.struct(*_HOST_RANKING_COLUMNS, "template", "variables").alias("host")
    host_tokens = F.col("host.tokens")
    mismatches = F.array_compact(
        F.transform("tokens", lambda token, i: F.when(token != host_tokens[i], i))
    )
    is_match = F.size("tokens") - F.size(mismatches) >= F.col("needed")

    # Try the leaf's top-ranked host first, so large groups of near duplicates skip the tiled search.
    paired = skew_join(
        unmatched,
        hosts.groupBy("leaf").agg(F.max(host).alias("host")),
        ["leaf"],
        "left",
    )
    paired = paired.withColumn("searching", host_tokens.isNotNull() & ~is_match)
    paired = materialize(
        paired.withColumn("host", F.when(~F.col("searching"), F.col("host")))
    )
    if not (pending := paired.filter("searching")).isEmpty():
        matches = skew_join(
            _match_hosts_by_tile(pending, hosts), hosts.select("shape", host), ["shape"]
        )
        best_matches = matches.groupBy(F.col("guest").alias("shape")).agg(
            F.max("host").alias("offer")
        )
        paired = skew_join(paired, best_matches, ["shape"], "left")
        paired = materialize(paired.withColumn("host", F.coalesce("host", "offer")))
    updates = {
        "template": F.coalesce("host.template", "template"),
        "variables": F.coalesce(
            F.array_union("host.variables", mismatches), "variables"
        ),
        "recurs": F.coalesce("host.recurs", "recurs"),
    }
    return paired.withColumns(updates).select(*unmatched.columns)


def _match_hosts_by_tile(unmatched: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compare each unmatched shape (``guest``) with every host in its leaf, in bounded tiles."""
    is_guest = F.col("is_guest")
    unmatched = unmatched.select(*hosts.columns).withColumn("is_guest", F.lit(True))
    combined = unmatched.union(hosts.withColumn("is_guest", F.lit(False)))
    combined = combined.withColumn("size", F.size("tokens"))
    n_batches, batch_tokens = plan_batches(combined)
    tile_fraction = F.least(
        F.greatest(F.col("size") / batch_tokens, F.lit(1 / _TILE_LINES)), F.lit(1.0)
    )
    part_counts = combined.groupBy("leaf").agg(
        F.ceil(F.sum(F.when(is_guest, tile_fraction))).alias("guest_parts"),
        F.ceil(F.sum(F.when(~is_guest, tile_fraction))).alias("host_parts"),
    )
    tiled = skew_join(combined, part_counts.na.drop(), ["leaf"])
    for side, is_on_side in (("guest", is_guest), ("host", ~is_guest)):
        n_parts = F.col(f"{side}_parts")
        own_part = F.array(F.pmod("shape", n_parts))
        all_parts = F.sequence(F.lit(0), n_parts - 1)
        tiled = tiled.withColumn(
            f"{side}_part", F.explode(F.when(is_on_side, own_part).otherwise(all_parts))
        )
    tile = F.xxhash64("leaf", "guest_part", "host_part").alias("tile")
    tiled = tiled.select(tile, "is_guest", "shape", "needed", *_HOST_RANKING_COLUMNS)
    batches = tiled.withColumn("batch", F.pmod("tile", F.lit(n_batches))).groupBy(
        "batch"
    )
    return batches.applyInArrow(_find_best_hosts, "guest bigint, shape bigint")


def _find_best_hosts(batch: pa.Table) -> pa.Table:
    """Per tile, pair each ``guest`` with the ``shape`` of its top-ranked matching host, if any."""
    batch = batch.sort_by("tile")
    columns = ("tile", "is_guest", "shape", "needed", "recurs", "centrality")
    tile, is_guest, shape, min_matches, recurs, centrality = (
        batch[name].to_numpy() for name in columns
    )
    tokens, sizes = from_list_array(batch["tokens"])
    starts, pairs = lengths_to_offsets(sizes), []
    for first_row, n_rows in zip(*find_runs(tile)):
        rows = np.arange(first_row, first_row + n_rows)
        guest_rows = rows[is_guest[rows]]
        host_rows = rows[~is_guest[rows]]
        host_tokens = tokens[starts[host_rows] + np.arange(sizes[first_row])[:, None]]
        rank = np.lexsort(
            (*host_tokens[::-1], centrality[host_rows], recurs[host_rows])
        ).argsort()
        for guest_row in guest_rows:
            guest_tokens = tokens[starts[guest_row] : starts[guest_row + 1], None]
            matches = np.flatnonzero(
                (host_tokens == guest_tokens).sum(axis=0) >= min_matches[guest_row]
            )
            if len(matches):
                pairs.append((guest_row, host_rows[matches[rank[matches].argmax()]]))
    guest_rows, host_rows = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"guest": shape[guest_rows], "shape": shape[host_rows]})
