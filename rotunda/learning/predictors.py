"""Binary classifiers for a bill's climate relevance, the organization's stance, and passage."""

from datetime import timedelta

from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_text, is_on_topic, is_passed
from rotunda.functions.text import words
from rotunda.keys import BILL_KEY, SCOPE_KEY, VERSION_ORDER
from rotunda.learning.training import score, train_and_score, with_split
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sinks.scratch import materialize
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.archive import (
    filter_climate,
    current_positions,
    join_to_bills,
    with_bill_key,
)

EARLY_PERIOD = timedelta(days=14)


def build_topic_examples(bills: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each bill's ``text``, labelled by whether the organization marked it as climate."""
    with_positions = bills.join(current_positions(positions), list(BILL_KEY), "left")
    return _select_text_examples(with_split(with_positions, F.col("judged_climate")))


def build_stance_examples(bills: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each climate bill's ``text``, labelled true if supported and false if opposed."""
    with_positions = filter_climate(bills).join(
        current_positions(positions), list(BILL_KEY), "left"
    )
    is_supported = F.when(
        F.col("stance").isin("support", "oppose"), F.col("stance") == "support"
    )
    return _select_text_examples(with_split(with_positions, is_supported))


def train_text_classifier(
    warehouse: Warehouse, name: str, examples: DataFrame, num_features: int = 1 << 15
) -> DataFrame:
    """Train a binary bag-of-words classifier and score the examples.

    Words are hashed into ``num_features`` buckets, so there is no limit on vocabulary size.
    """
    encoder = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    tokenized = examples.withColumn("words", F.array_distinct(words("text"))).drop(
        "text"
    )
    # The pseudo-examples contain only the empty token, which never occurs in real text.
    return train_and_score(
        warehouse, name, tokenized, [encoder], {"words": F.array(F.lit(""))}
    )


def classify_bills(model_path: str, bills: DataFrame) -> DataFrame:
    """Score source bills with a saved topic model, adding the keyword match for comparison."""
    selected = bills.select(
        *SCOPE_KEY, "bill_id", "number", "title", "description", "status"
    )
    derived_columns = {
        "keyword_match": is_on_topic(CLIMATE_KEYWORDS),
        "words": words(bill_text()),
    }
    scored = score(model_path, selected.withColumns(derived_columns)).drop("words")
    return scored.withColumn("predicted", F.col("probability") >= 0.5)


def build_passage_examples(versions: DataFrame, sponsorships: DataFrame) -> DataFrame:
    """Return each bill labelled by whether it passed, with features from early sponsorships only."""
    bills = materialize(
        with_bill_key(versions, "number")
        .groupBy(*BILL_KEY)
        .agg(
            F.max_by(is_passed(), F.struct(*VERSION_ORDER)).alias("is_passed"),
            F.min("seen_at").alias("first_seen_at"),
        )
    )
    lead_party = F.min(F.when(F.col("is_primary"), F.col("party")))
    sponsor_features = (
        join_to_bills(sponsorships, bills, "first_seen_at")
        .filter(F.col("seen_at") - F.col("first_seen_at") <= EARLY_PERIOD)
        .groupBy(*BILL_KEY)
        .agg(
            F.count_distinct("ocd_person_id").alias("sponsors"),
            (F.min("party") != F.max("party")).alias("is_bipartisan"),
            lead_party.alias("lead_party"),
        )
    )
    num_sponsors = F.coalesce("sponsors", F.lit(0))
    return with_split(
        bills.join(sponsor_features, list(BILL_KEY), "left"), F.col("is_passed")
    ).select(
        *BILL_KEY,
        "split",
        "label",
        num_sponsors.alias("early_sponsors"),
        F.log1p(num_sponsors).alias("backing"),
        "is_bipartisan",
        "lead_party",
    )


def train_passage_classifier(
    warehouse: Warehouse, name: str, examples: DataFrame
) -> DataFrame:
    """Train a passage classifier on sponsor count and party features, and score the examples."""
    input_defaults = {
        "backing": F.lit(0.0),
        "is_bipartisan": F.lit(None),
        "lead_party": F.lit(None),
    }
    encoder = FeatureHasher(
        inputCols=list(input_defaults), outputCol="features", numFeatures=1024
    )
    return train_and_score(warehouse, name, examples, [encoder], input_defaults)


def _select_text_examples(labelled: DataFrame) -> DataFrame:
    return labelled.select(*BILL_KEY, "split", "label", bill_text().alias("text"))
