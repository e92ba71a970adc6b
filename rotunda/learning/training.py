"""Training, persistence and evaluation of binary classifiers.

The split is temporal to match production use: train on earlier sessions and test on later ones.
"""

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.sinks.scratch import materialize
from rotunda.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

# Sessions that sort lexicographically before this value form the training set.
FIRST_TEST_SESSION = "2023"


def with_split(
    bills: DataFrame, label: Column, first_test_session: str = FIRST_TEST_SESSION
) -> DataFrame:
    """Add ``split`` (train, test or unlabelled) and the boolean ``label``."""
    split = F.when(label.isNull(), "unlabelled").when(
        F.col("session") < first_test_session, "train"
    )
    return bills.withColumns({"split": split.otherwise("test"), "label": label})


def train_and_score(
    warehouse: Warehouse,
    name: str,
    examples: DataFrame,
    encoders: Sequence,
    input_defaults: dict,
) -> DataFrame:
    """Fit and save a logistic regression, then write every example's predicted ``probability``.

    ``encoders`` transform the input columns into ``features``. ``input_defaults`` holds those
    columns' values for an uninformative pseudo-example, which is added once per class. This acts as
    Laplace smoothing and keeps the model defined when either or both classes have no examples yet.
    """
    examples = materialize(examples)
    default_columns = [value.alias(column) for column, value in input_defaults.items()]
    class_ids = warehouse.spark.range(2, numPartitions=1)
    pseudo_examples = class_ids.select(
        (F.col("id") == 1).alias("label"), *default_columns
    )
    train_df = (
        examples.filter(F.col("split") == "train")
        .select(*pseudo_examples.columns)
        .union(pseudo_examples)
    )
    classifier = LogisticRegression(
        labelCol="target",
        probabilityCol="chances",
        regParam=0.005,
        elasticNetParam=0.5,
        standardization=False,
        tol=1e-4,
    )
    model = Pipeline(stages=[*encoders, classifier]).fit(
        train_df.withColumn("target", F.col("label").cast("double"))
    )
    model_path = (warehouse.root / f"{name}_model/{uuid4().hex}").uri
    model.save(model_path)

    output_columns = [
        column for column in examples.columns if column not in input_defaults
    ]
    scores = warehouse.replace(
        name, score(model_path, examples).select(*output_columns, "probability")
    )
    report_model_metrics(warehouse, name, scores, model_path)
    return scores


def score(model_path: str, examples: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a saved model."""
    scored = PipelineModel.load(model_path).transform(examples)
    return scored.select(
        *examples.columns, vector_to_array("chances")[1].alias("probability")
    )


def report_model_metrics(
    warehouse: Warehouse, name: str, scores: DataFrame, model_path: str
) -> None:
    """Write test-set accuracy and ROC AUC to the table ``<name>_quality`` and log them."""
    test_df = scores.filter(F.col("split") == "test")
    is_correct = (F.col("probability") >= 0.5) == F.col("label")
    auc = None
    if not test_df.isEmpty():
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(
            test_df.select(F.col("label").cast("double"), "probability")
        )
    has_both_labels = F.bool_or("label") & ~F.bool_and("label")
    metrics = test_df.agg(
        F.count("*").alias("test_bills"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
        F.when(has_both_labels, F.lit(auc).cast("double")).alias("area_under_roc"),
        F.lit(model_path).alias("model_path"),
    )
    log.info("%s: %s", name, warehouse.replace(f"{name}_quality", metrics).first())
