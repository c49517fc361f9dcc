"""Match a file's columns to the schema by their values, to handle renamed or missing headers."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.functions.aggregates import row_count
from driftload.functions.dates import utc_literal
from driftload.functions.fields import DECIMAL_PATTERN, INTEGER
from driftload.models.classifier import TRAIN, Predictions, classify, split_name
from driftload.operators.binding import (
    BindingMode,
    bind,
    typed_columns,
    split_records,
    with_header_positions,
)
from driftload.scratch import materialize
from driftload.sources.raw_files import RawFiles

log = logging.getLogger(__name__)

FIELD_KEY_COLUMNS = ["file_id", "field_no"]
# A shape encodes one of three value types and two sizes, each quantized into this many buckets.
SCALE_STEPS = 32
SHAPE_COUNT = 3 * SCALE_STEPS**2
# Normalize each column's histogram to this total so that large files do not dominate training.
COLUMN_WEIGHT = 100
SMOOTHING = 0.02
# Frequency floor for shapes never observed in a column.
MIN_SHAPE_FREQUENCY = 1e-4
# A field matches a column if its cross-entropy is at most this many nats above the column entropy.
MAX_KL_DIVERGENCE = 2.0
# A header name containing another delimiter is really several names that were not split.
FOREIGN_SEPARATOR = r"[;|\t]"


def match_columns(
    files: RawFiles, schema: StructType, test_from: datetime
) -> Predictions:
    """Predict a schema column for each header position that has values, in every file.

    The features are a histogram of value shapes, computed in one scan; header name and position are
    not used. Files uploaded at or after `test_from` are held out to measure accuracy. Some column
    is always predicted, so `misfit` measures how far the values diverge from that column's.
    """
    files = with_header_positions(files, schema).settled()
    field_no = F.col("field_no")
    label = F.when(
        F.array_contains("slots", field_no), F.try_element_at("header_names", field_no)
    )
    columns = materialize(
        _count_shapes(files)
        .join(files.manifest, "file_id")
        .select(
            "file_id",
            "field_no",
            "value_count",
            split_name(label, F.col("uploaded_at") >= utc_literal(test_from)),
            label.alias("known_column"),
            "shapes",
        )
    )
    estimator = NaiveBayes(smoothing=SMOOTHING)
    result = classify(
        columns, "known_column", "predicted_column", estimator, _featurize
    )
    log.info(
        "column accuracy on %d test columns: %s", result.test_count, result.accuracy
    )
    matches = materialize(result.rows)
    return replace(
        result,
        rows=matches.drop("shapes").join(
            _compute_kl_divergences(matches), FIELD_KEY_COLUMNS, "left"
        ),
    )


def read_matched_rows(
    files: RawFiles, schema: StructType, matches: DataFrame
) -> DataFrame:
    """Read by header name, filling columns missing from the header from their matched fields.

    `matches` holds the rows from `match_columns`. `recovered_columns` lists the columns filled this
    way. Unmatched columns stay null. If several fields match one column, the first is used.
    """
    files = with_header_positions(files, schema)
    predicted = F.col("predicted_column")
    positions = [
        F.min(F.when(predicted == name, F.col("field_no"))) for name in schema.names
    ]
    renamed = _find_renamed_fields(files.manifest, matches)
    proposed = renamed.groupBy("file_id").agg(F.array(*positions).alias("proposed"))

    def resolve_position(position: Column, index: Column) -> Column:
        return F.when(position > 0, position).otherwise(
            F.zeroifnull(F.get("proposed", index))
        )

    def is_recovered(name: Column, index: Column) -> Column:
        return (F.get("slots", index) == 0) & F.get("proposed", index).isNotNull()

    matched = files.with_manifest(files.manifest.join(proposed, "file_id", "left"))
    matched = matched.with_columns(
        recovered_columns=F.array_join(
            F.filter(F.lit(schema.names), is_recovered), ","
        ),
        slots=F.transform("slots", resolve_position),
    )
    records = bind(split_records(matched), schema, BindingMode.NAME)
    return records.select("file_id", *typed_columns(schema), "recovered_columns")


def value_shape(text: Column) -> Column:
    """Encode a value's type and approximate size as an integer below `SHAPE_COUNT`.

    Integers use digit count and trailing zeros, since subscriber counts have few significant
    digits. Decimals use the length of the integer part. Text uses length and number of spaces.
    """
    length = F.length(text)
    trailing_zeros = length - F.length(F.rtrim(text, F.lit("0")))
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return (
        F.when(text.rlike(INTEGER), _encode_shape(0, length, trailing_zeros))
        .when(
            text.rlike(DECIMAL_PATTERN), _encode_shape(1, F.instr(text, "."), F.lit(0))
        )
        .otherwise(_encode_shape(2, length, space_count))
    )


def _find_renamed_fields(headers: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the fields with unknown names that can safely be treated as renamed schema columns.

    A name that co-occurs with its matched column in any header is a separate column. Count columns
    are hard to distinguish, so if any field matches no column, the file is assumed to have added
    columns rather than renamed them, and all its fields are excluded.
    """
    cooccurrences = headers.select(F.col("header_names").alias("others")).distinct()
    cooccurrences = cooccurrences.withColumn("seen", F.explode("others"))
    is_separate_column = F.expr(
        "name = seen AND array_contains(others, predicted_column)"
    )
    candidates = (
        matches.where(F.col("known_column").isNull())
        .join(headers.select("file_id", "header_names"), "file_id")
        .withColumn("name", F.try_element_at("header_names", "field_no"))
        .join(cooccurrences, is_separate_column, "left_anti")
    )
    is_mismatch = (F.col("misfit") > MAX_KL_DIVERGENCE) | F.col("name").rlike(
        FOREIGN_SEPARATOR
    )
    return candidates.join(
        candidates.where(is_mismatch).select("file_id"), "file_id", "left_anti"
    )


def _compute_kl_divergences(matches: DataFrame) -> DataFrame:
    """Compute each field's shape cross-entropy under its matched column, minus column entropy."""
    frequency = F.col("share")
    shapes = matches.select(
        "*", F.explode("shapes").alias("shape", "values")
    ).withColumn("share", F.col("values") / F.col("value_count"))
    baseline = (
        shapes.where(F.col("split_name") == TRAIN)
        .groupBy(F.col("known_column").alias("predicted_column"), "shape")
        .agg(F.sum(frequency).alias("usual"))
        .withColumn(
            "usual", F.expr("usual / sum(usual) OVER (PARTITION BY predicted_column)")
        )
    )
    entropy = baseline.groupBy("predicted_column").agg(
        F.expr("-sum(usual * ln(usual)) AS entropy")
    )
    neg_log_prob = -F.log(F.greatest("usual", F.lit(MIN_SHAPE_FREQUENCY)))
    return (
        shapes.join(entropy, "predicted_column")
        .join(baseline, ["predicted_column", "shape"], "left")
        .groupBy(*FIELD_KEY_COLUMNS)
        .agg(F.sum(frequency * (neg_log_prob - F.col("entropy"))).alias("misfit"))
    )


def _encode_shape(value_type: int, *sizes: Column) -> Column:
    """Pack the type and sizes into one integer. Small sizes are exact, large ones log-bucketed."""
    shape = F.lit(value_type)
    for size in sizes:
        bucket = F.least((7 * F.log1p(size)).cast("int"), F.lit(SCALE_STEPS - 1))
        shape = shape * SCALE_STEPS + bucket
    return shape


def _count_shapes(files: RawFiles) -> DataFrame:
    """Return `value_count` and a shape-to-count map, `shapes`, per file and header position."""
    fields_with_header = F.slice("fields", 1, F.size("header_names"))
    shape = value_shape(F.col("text")).alias("shape")
    return (
        split_records(files)
        .select("file_id", F.posexplode(fields_with_header).alias("place", "text"))
        .where(F.col("text") != "")
        .groupBy("file_id", (F.col("place") + 1).alias("field_no"), shape)
        .agg(row_count().alias("values"))
        .groupBy("file_id", "field_no")
        .agg(
            F.sum("values").alias("value_count"),
            F.map_from_entries(F.collect_list(F.struct("shape", "values"))).alias(
                "shapes"
            ),
        )
    )


def _featurize(columns: DataFrame, labels: int) -> DataFrame:
    value_weight = COLUMN_WEIGHT / F.col("value_count")
    shape_ids = F.sequence(F.lit(0), F.lit(SHAPE_COUNT - 1))
    histogram = F.transform(
        shape_ids, lambda x: F.zeroifnull(F.col("shapes")[x]) * value_weight
    )
    return columns.withColumn("features", array_to_vector(histogram))
