"""Jobs that train and apply models on a directory of input tables."""

from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotunda.learning import predictors, reviews
from rotunda.learning.ideal_points import estimate_ideal_points
from rotunda.learning.themes import assign_bill_themes
from rotunda.learning.training import report_model_metrics
from rotunda.operators.screening import filter_accepted
from rotunda.sinks.scratch import materialize
from rotunda.sinks.warehouse import Warehouse
from rotunda.sources.archive import read_bills
from rotunda.sources.masterlists import source_bills
from rotunda.sources.tables import read_table, read_tables


def climate_bill_classifier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a climate topic classifier to improve on the keyword filter, and score every bill."""
    positions = read_table(spark, data_dir, "bill_positions")
    examples = predictors.build_topic_examples(read_bills(spark, data_dir), positions)
    scores = predictors.train_text_classifier(
        Warehouse(spark, warehouse_dir), "topic_scores", examples
    )
    return scores.withColumn("predicted", F.col("probability") >= 0.5)


def classify_open_bills(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score bills from open sessions with the saved climate classifier and write the predictions.

    If ``model_path`` is omitted, use the warehouse's classifier, training one if none exists.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if model_path is None:
        if not warehouse.exists("topic_scores_quality"):
            climate_bill_classifier(spark, data_dir, warehouse.root.uri)
        model_path = warehouse.read("topic_scores_quality").first().model_path
    bills = filter_accepted(
        source_bills(read_table(spark, data_dir, "masterlist_responses"))
    )
    return warehouse.replace(
        "open_bill_scores", predictors.classify_bills(model_path, bills)
    )


def stance_predictor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on past positions to predict the organization's support for each climate bill."""
    examples = _load_stance_examples(spark, data_dir)
    return predictors.train_text_classifier(
        Warehouse(spark, warehouse_dir), "stance_scores", examples
    )


def passage_predictor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a model to predict a bill's passage from its sponsors in the first two weeks."""
    tables = read_tables(spark, data_dir, "bill_versions", "sponsorships")
    examples = predictors.build_passage_examples(*tables)
    return predictors.train_passage_classifier(
        Warehouse(spark, warehouse_dir), "passage_scores", examples
    )


def legislator_ideal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate legislators' ideal points within each chamber from their roll call votes."""
    return estimate_ideal_points(read_table(spark, data_dir, "roll_calls"))


def climate_bill_themes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster climate bills into named themes and write each bill's theme."""
    themes = assign_bill_themes(read_bills(spark, data_dir))
    return Warehouse(spark, warehouse_dir).replace("climate_bill_themes", themes)


def language_model_bill_review(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model: str | None = None,
    tasks: int | None = None,
    precedents: int = reviews.FEW_SHOT_EXAMPLES_PER_CLASS,
) -> DataFrame:
    """Write a language model's predicted stance and explanation for each climate bill.

    ``model`` names the function that loads a generative model, as ``package.module:function``.
    ``tasks`` sets the parallelism and ``precedents`` the number of few-shot examples per class.
    If ``model`` is omitted, bigram models are trained on the organization's past stances.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    examples = materialize(_load_stance_examples(spark, data_dir))
    if model:
        load_model = resolve_name(model)
        model_reviews = reviews.review_with_model(
            warehouse, examples, load_model, model, tasks, precedents
        )
        return warehouse.replace("bill_reviews", model_reviews)
    bigrams = warehouse.replace("bill_reviews_model", reviews.train_bigrams(examples))
    bigram_reviews = warehouse.replace(
        "bill_reviews", reviews.review_with_bigrams(examples, bigrams)
    )
    report_model_metrics(
        warehouse,
        "bill_reviews",
        bigram_reviews,
        warehouse.folders("bill_reviews_model")[0],
    )
    return bigram_reviews


def _load_stance_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = read_table(spark, data_dir, "bill_positions")
    return predictors.build_stance_examples(read_bills(spark, data_dir), positions)
