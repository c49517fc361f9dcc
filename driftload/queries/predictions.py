"""Model training and inference on the full dataset."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from driftload.models.categories import predict_categories
from driftload.models.column_matching import match_columns, read_matched_rows
from driftload.models.damage import score_corrupt_rows
from driftload.models.likes import impute_likes
from driftload.queries.workspace import read_listings
from driftload.schema import FEED_SCHEMA
from driftload.sources.archive import open_archive

COLUMN_HOLDOUT_START = datetime(2024, 1, 19)


def category_backfill_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a category for every video. Videos first seen in 2024 are held out."""
    return predict_categories(
        read_listings(spark, sf_dir), test_from=date(2024, 1, 1)
    ).rows


def column_matching_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each file's columns to feed columns. Uploads from 2024-01-19 onward are held out."""
    matches = match_columns(
        open_archive(spark, sf_dir), FEED_SCHEMA, COLUMN_HOLDOUT_START
    )
    return matches.rows.drop("misfit")


def renamed_header_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all records by column name, inferring the mapping of unknown columns from their values."""
    files = open_archive(spark, sf_dir)
    matches_df = match_columns(files, FEED_SCHEMA, COLUMN_HOLDOUT_START).rows
    return read_matched_rows(files, FEED_SCHEMA, matches_df)


def damaged_row_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every listing for corruption from shifted, swapped or inflated values."""
    return score_corrupt_rows(read_listings(spark, sf_dir))


def likes_imputation_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute hidden or unparsable like counts."""
    return impute_likes(read_listings(spark, sf_dir))


# The two slopes come from simple regressions, by the Frisch-Waugh-Lovell theorem.
LIKES_IMPUTATION_MODEL_SQL = """
WITH usable AS (
    SELECT *, ln(1.0 + views::DOUBLE) AS x, ln(1.0 + channel_subscribers::DOUBLE) AS z
    FROM video_stats WHERE views >= 0 AND channel_subscribers >= 0
), known AS (SELECT x, z, ln(1.0 + likes::DOUBLE) AS y FROM usable WHERE likes >= 0
), slopes AS (
    SELECT regr_slope(y, x - z * (SELECT regr_slope(x, z) FROM known)) AS b,
        regr_slope(y, z - x * (SELECT regr_slope(z, x) FROM known)) AS c,
        avg(y) - b * avg(x) - c * avg(z) AS a
    FROM known WHERE (SELECT corr(x, z) ^ 2 < 1 - 1e-12 FROM known)
)
SELECT partition_date, channel_name, video_title, views, channel_subscribers,
    (SELECT greatest(exp(a + b * x + c * z) - 1, 0) FROM slopes WHERE a IS NOT NULL)
        AS estimated_likes
FROM usable WHERE likes IS NULL OR likes < 0"""
