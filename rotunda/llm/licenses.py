"""License detection by diagonal voting, using only built-in DataFrame functions.

Every rolling word k-gram of a document is joined on its hash to its occurrences in the templates.
Each hit votes for a *diagonal*: its position in the document minus its position in the template. A
verbatim copy puts all its votes on one diagonal, and every inserted or deleted word shifts the rest
to an adjacent one. Adjacent diagonals are merged into a span, which is accepted if it contains
enough of the template's words in the template's order.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotunda.llm.frames import select_keyed_texts
from rotunda.llm.license_texts import BASE_PHRASES, LICENSE_NAMES, LICENSE_NOTICES
from rotunda.llm.words import WORD_PATTERN
from rotunda.operators.joins import skew_join
from rotunda.sinks.scratch import materialize

# Above this many template k-grams in total, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_GRAMS = 500_000


def build_standard_templates(
    spark: SparkSession, notice_coverage: float = 0.7
) -> DataFrame:
    """Return the built-in templates as ``label``, ``text``, ``min_coverage`` and ``is_base``."""
    template_groups = (
        (BASE_PHRASES, 1.0, True),
        (LICENSE_NAMES, 1.0, False),
        (LICENSE_NOTICES, notice_coverage, False),
    )
    rows = [
        F.struct(*map(F.lit, (label, text, min_coverage, is_base)))
        for entries, min_coverage, is_base in template_groups
        for label, text in entries
    ]
    templates = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    return templates.toDF("label", "text", "min_coverage", "is_base")


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, k: int = 3, max_shift: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``spans`` for each (``doc_id``, ``text``) row.

    Each span is one template match, with its zero-based ``first_word`` and ``last_word``, the
    template's ``label`` and ``is_base``, and ``coverage``, the fraction of template words matched.
    Templates use the schema of ``build_standard_templates`` and need at least ``k`` words. Those
    with a ``min_coverage`` of 1 must match word for word; the others tolerate gaps of up to
    ``max_shift`` inserted or deleted words.

    Texts are not truncated; null and empty texts have no words and no spans. Duplicate rows get
    identical results, while different texts with the same or a null id are scanned separately.
    Other columns are ignored, and empty input returns an empty result.
    """
    if templates is None:
        templates = build_standard_templates(docs.sparkSession)
    kgrams = _explode_kgrams(select_keyed_texts(docs), k).join(
        _index_template_kgrams(templates, k), "hash", "left"
    )
    # Keep each row's first k-gram, matched or not, to avoid tokenizing again for the word count.
    is_first = F.coalesce("place", F.lit(0)) == 0
    filtered_kgrams = materialize(
        kgrams.filter(is_first | F.col("uses").isNotNull()).drop("hash")
    )
    hits = filtered_kgrams.select("doc_key", "place", "gram", F.inline("uses"))
    spans = _verify_matches(
        _merge_adjacent_diagonals(_count_diagonal_votes(hits, k), max_shift), k
    )
    spans_per_doc = spans.groupBy("doc_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    result = skew_join(
        filtered_kgrams.filter(is_first), spans_per_doc, ["doc_key"], "left"
    )
    return result.select(
        "doc_key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _explode_kgrams(df: DataFrame, k: int) -> DataFrame:
    """Explode ``text`` into one row per k-gram. A text with none keeps a row with null ``place``."""
    passthrough_cols = [name for name in df.columns if name != "text"]
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    tokenized = df.select(
        *passthrough_cols,
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    tokenized = tokenized.withColumn("n_words", F.size("words").cast("bigint"))
    n_kgrams = F.greatest(F.size("words") - k + 1, F.lit(0))
    kgram_array = F.arrays_zip(
        *(F.slice("words", start + 1, n_kgrams) for start in range(k))
    )
    kgrams = tokenized.select(
        *passthrough_cols,
        "n_words",
        F.posexplode_outer(kgram_array).alias("place", "gram"),
    )
    return kgrams.withColumn("hash", F.xxhash64("gram"))


def _index_template_kgrams(templates: DataFrame, k: int) -> DataFrame:
    metadata_cols = ["label", "min_coverage", "is_base"]
    kgrams = _explode_kgrams(
        templates.select(F.xxhash64("text").alias("id"), *metadata_cols, "text"), k
    )
    n_rows, n_kgrams = kgrams.agg(F.count("*"), F.count("place")).first()
    if n_kgrams < n_rows:
        raise ValueError(f"every template needs at least {k} words")
    template = F.struct("id", *metadata_cols, "n_words").alias("template")
    posting = F.struct(
        template, F.col("place").alias("offset"), F.col("gram").alias("wording")
    )
    inverted_index = kgrams.groupBy("hash").agg(F.collect_set(posting).alias("uses"))
    return (
        F.broadcast(inverted_index)
        if n_kgrams <= MAX_BROADCAST_GRAMS
        else inverted_index
    )


def _count_diagonal_votes(hits: DataFrame, k: int) -> DataFrame:
    """Collect ``votes`` per diagonal. Drop single votes as noise unless the template is one k-gram."""
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    vote = F.struct(
        "place", "offset", (F.col("gram") == F.col("wording")).alias("same_words")
    )
    diagonals = hits.groupBy("doc_key", "template", diagonal).agg(
        F.collect_set(vote).alias("votes")
    )
    return diagonals.filter((F.size("votes") > 1) | (F.col("template.n_words") == k))


def _merge_adjacent_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    window = Window.partitionBy("doc_key", "template").orderBy("diagonal")
    # Separate occurrences are at least the required word count apart and must not be merged.
    required_words = F.ceil(F.col("template.min_coverage") * F.col("template.n_words"))
    max_gap = F.when(
        F.col("template.min_coverage") < 1,
        F.least(F.lit(max_shift), required_words - 1),
    )
    is_same_band = F.col("diagonal") - F.lag("diagonal").over(window) <= max_gap
    flagged = diagonals.withColumn("opens", F.when(is_same_band, 0).otherwise(1))
    bands = flagged.withColumn("band", F.sum("opens").over(window))
    votes = F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    return bands.groupBy("doc_key", "template", "band").agg(votes)


def _verify_matches(bands: DataFrame, k: int) -> DataFrame:
    """Return a span for each band that meets its template's ``min_coverage``.

    Coverage is computed by discarding hash collisions, chaining the votes that advance in both the
    document and the template, and counting the words they cover.
    """

    def extend_chain(chain, vote):
        step = F.least(
            vote["place"] - chain["place"], vote["offset"] - chain["offset"], F.lit(k)
        )
        extended = F.struct(
            vote["place"], vote["offset"], (chain["words"] + step).alias("words")
        )
        return F.when(step > 0, extended).otherwise(chain)

    initial_chain = F.expr(f"named_struct('place', {-k}, 'offset', {-k}, 'words', 0)")
    verified = bands.withColumn(
        "votes", F.filter("votes", lambda vote: vote["same_words"])
    )
    chained = verified.withColumn(
        "chain", F.aggregate("votes", initial_chain, extend_chain)
    )
    span = F.struct(
        F.get("votes", 0)["place"].cast("bigint").alias("first_word"),
        (F.col("chain.place") + k - 1).cast("bigint").alias("last_word"),
        "template.label",
        "template.is_base",
        (F.col("chain.words") / F.col("template.n_words")).alias("coverage"),
    )
    accepted = chained.filter(span["coverage"] >= F.col("template.min_coverage"))
    return accepted.select("doc_key", span.alias("span"))
