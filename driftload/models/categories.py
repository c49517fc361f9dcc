"""Predict the category of videos that left the feed before that column was added."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import all_not_null
from driftload.models.classifier import (
    MAX_TRAINING_ROWS,
    Predictions,
    classify,
    split_name,
)
from driftload.operators.evolution import earliest_value
from driftload.schema import VIDEO_KEY
from driftload.scratch import materialize

log = logging.getLogger(__name__)

# Cap the number of hashed features to bound the model size. Values shifted in from other columns
# can create arbitrarily many labels, in which case each label gets fewer features.
MAX_FEATURES = 2**17
MAX_MODEL_WEIGHTS = 2**23


def predict_categories(
    df: DataFrame, test_from: date, max_training_videos: int = MAX_TRAINING_ROWS
) -> Predictions:
    """Train a classifier on title, channel and duration, and predict every video's category.

    Labelled videos that first appear on or after `test_from` are held out to measure accuracy. At
    most `max_training_videos` of the remaining labelled videos are used for training.
    """
    label = earliest_value("video_category")
    videos = materialize(
        df.where(all_not_null(*VIDEO_KEY, "partition_date"))
        .groupBy(*VIDEO_KEY)
        .agg(
            split_name(label, F.min("partition_date") >= F.lit(test_from)),
            label.alias("known_category"),
            F.max("video_duration_minutes").alias("duration"),
        )
    )
    # Complement naive Bayes avoids the standard model's majority-class bias (Rennie et al., 2003).
    estimator = NaiveBayes(modelType="complement")
    result = classify(
        videos,
        "known_category",
        "predicted_category",
        estimator,
        _featurize,
        max_training_videos,
    )
    log.info(
        "category accuracy on %d test videos: %s", result.test_count, result.accuracy
    )
    return replace(result, rows=result.rows.drop("duration"))


def _featurize(videos: DataFrame, labels: int) -> DataFrame:
    num_features = max(min(MAX_FEATURES, MAX_MODEL_WEIGHTS // labels), 1)
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    return hasher.transform(videos.withColumn("tokens", _tokens())).drop("tokens")


def _tokens() -> Column:
    """Build tokens from the distinct title words, the channel and the log2 duration bucket."""
    words = F.regexp_extract_all(
        F.lower("video_title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    channel = F.concat(F.lit("channel:"), F.lower(F.trim("channel_name")))
    duration_bucket = F.concat_ws(
        "", F.lit("minutes:"), F.log2("duration").try_cast("int")
    )
    return F.array_union(words, F.array(channel, duration_bucket))
