"""Classify examples with Spark ML's naive Bayes and evaluate it on a held-out test set."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import row_count, row_hash
from driftload.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
MAX_TRAINING_ROWS = 250_000


@dataclass(frozen=True)
class Predictions:
    """Examples with their predicted labels, plus the test set size and accuracy."""

    rows: DataFrame
    test_count: int
    accuracy: float | None


def split_name(label: Column, is_recent: Column) -> Column:
    """Split labelled examples into train and test by time, since the model scores later data."""
    split = F.when(label.isNull(), UNLABELLED).when(is_recent, TEST).otherwise(TRAIN)
    return split.alias("split_name")


def classify(
    examples: DataFrame,
    label_col: str,
    prediction_col: str,
    estimator: NaiveBayes,
    featurize: Callable[[DataFrame, int], DataFrame],
    max_rows: int = MAX_TRAINING_ROWS,
) -> Predictions:
    """Fit a model for `label_col` on the training split and add `prediction_col` to all examples.

    `examples` must have a `split_name` column and is scanned several times. `featurize` adds the
    `features` column, given the number of labels. Training uses a hash-based sample of at most
    `max_rows` rows and covers every label in that sample. Prediction needs no shuffle. If there
    are no training examples, all predictions are null.
    """
    train_df = materialize(
        _sample_by_hash(examples.where(F.col("split_name") == TRAIN), max_rows)
    )
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    labels = indexer.labels
    if len(labels) > 1:
        model = estimator.fit(featurize(indexer.transform(train_df), len(labels)))
        model.setProbabilityCol("").setRawPredictionCol("")
        decoder = IndexToString(
            inputCol="prediction", outputCol=prediction_col, labels=labels
        )
        scored = model.transform(featurize(examples, len(labels)))
        df = decoder.transform(scored).drop("features", "prediction")
    else:
        df = examples.withColumn(
            prediction_col, F.lit(min(labels, default=None)).cast("string")
        )
    is_correct = F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int")
    test_df = df.where(F.col("split_name") == TEST)
    return Predictions(df, *test_df.agg(row_count(), F.avg(is_correct)).first())


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the rows with the lowest hashes, pre-filtering to reduce the data sent to the sort."""
    unit_hash = row_hash(df) / 2.0**64 + 0.5
    return (
        df.where(unit_hash * df.count() <= 2 * max_rows)
        .orderBy(unit_hash)
        .limit(max_rows)
    )
