"""Unsupervised clustering of climate bills into named themes.

Bills and words form a bipartite graph. Edges are weighted by how well the word distinguishes
climate bills from other bills and from each other, which excludes legal boilerplate without a
stop-word list. Themes are the communities detected in this graph, so neither the vocabulary nor the
number of themes is fixed in advance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_text
from rotunda.functions.text import words
from rotunda.keys import BILL_KEY
from rotunda.operators.communities import bipartite_communities
from rotunda.operators.joins import skew_join
from rotunda.operators.ranking import top_n_per_key
from rotunda.operators.sequences import with_row_number
from rotunda.sinks.scratch import materialize

# Standard errors subtracted from a word's excess count in climate bills to discount noise.
NOISE_STANDARD_ERRORS = 1.0
WORDS_PER_THEME_NAME = 3
WORDS_PER_THEME = 8
FALLBACK_THEME = "other"


def assign_bill_themes(bills: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each climate bill to a theme, numbered from 1 by size and named after its top words.

    A higher ``resolution`` gives more and narrower themes. A bill that shares no discriminative
    word with any other gets theme 0.
    """
    tokenized = bills.select(
        *BILL_KEY, "is_climate", F.array_distinct(words(bill_text())).alias("words")
    )
    tokenized = materialize(tokenized.withColumn("member", F.xxhash64(*BILL_KEY)))
    edges = materialize(_build_bill_word_edges(tokenized))
    communities = bipartite_communities(edges, resolution)
    member_themes = skew_join(
        communities, _describe_themes(communities, edges), ["community"]
    )
    assigned = tokenized.filter("is_climate").join(member_themes, "member", "left")
    theme_name = F.array_join(F.slice("typical", 1, WORDS_PER_THEME_NAME), ", ")
    return assigned.select(
        *BILL_KEY,
        F.coalesce("theme_id", F.lit(0)).cast("int").alias("theme_id"),
        F.coalesce(theme_name, F.lit(FALLBACK_THEME)).alias("theme_name"),
        F.coalesce("typical", F.array()).alias("theme_words"),
    )


def _build_bill_word_edges(tokenized: DataFrame) -> DataFrame:
    """Build an edge from each climate bill to each of its words with a positive ``weight``."""
    count_aggs = F.count_if("is_climate").alias("on_topic"), F.count("*").alias("bills")
    corpus_counts = tokenized.agg(*count_aggs).first()
    climate_share = corpus_counts.on_topic / max(corpus_counts.bills, 1)
    bill_words = tokenized.select(
        "member", "is_climate", F.explode("words").alias("item")
    )
    observed = F.col("on_topic")
    expected = F.col("bills") * climate_share
    excess = (
        observed
        - expected
        - NOISE_STANDARD_ERRORS * F.sqrt(expected * (1 - climate_share))
    )
    # With too few non-climate bills to compare against, treat all words as equally specific.
    specificity = (
        excess / (F.col("bills") - expected) if climate_share < 0.8 else F.lit(1.0)
    )
    weight = specificity * F.log((corpus_counts.on_topic + 1) / observed)
    word_counts = bill_words.groupBy("item").agg(*count_aggs).filter(observed > 1)
    word_weights = word_counts.select(
        "item", F.round(weight * 1000).cast("bigint").alias("weight")
    )
    climate_bill_words = bill_words.filter("is_climate").drop("is_climate")
    return skew_join(climate_bill_words, word_weights.filter("weight > 0"), ["item"])


def _describe_themes(communities: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``community`` with its ``theme_id`` and highest-weighted words (``typical``)."""
    total_weight = F.sum("weight").alias("total")
    word_totals = (
        edges.join(communities, "member").groupBy("community", "item").agg(total_weight)
    )
    top_words = top_n_per_key(
        word_totals, ["community"], [F.desc("total"), "item"], WORDS_PER_THEME
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("position", "item")))[
        "item"
    ].alias("typical")
    sizes = communities.groupBy("community").count()
    themes = materialize(
        top_words.groupBy("community").agg(ranked_words).join(sizes, "community")
    )
    return with_row_number(
        themes, [], [F.desc("count"), "typical", "community"], "theme_id"
    )
