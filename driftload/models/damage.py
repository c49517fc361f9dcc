"""Compute an anomaly score for every published row.

Loading by position can silently corrupt rows: values shift into the next column, get swapped, or
arrive in a different unit. Corrupt rows are unlabelled, so the baseline is learned from the table
itself, using quantiles that are robust to a few percent of corrupt rows. The signals are:

* ratios within a row, such as likes to views;
* jumps relative to the same video's neighbouring listings;
* anomaly flags, such as a number in a text column, or a video listed on only one day.

Each signal is scaled to a z-score, and the row's score is their Euclidean norm.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions.aggregates import all_not_null
from driftload.functions.fields import DECIMAL_PATTERN
from driftload.operators.merging import LISTING_KEY
from driftload.operators.skew import salted_join
from driftload.schema import COUNT_COLUMNS, VIDEO_KEY
from driftload.scratch import materialize

NUMERIC_COLUMNS = (*COUNT_COLUMNS, "video_duration_minutes")
TEXT_COLUMNS = ("video_title", "channel_name", "video_category")
# Key on a hash of the channel and title to avoid sorting or storing long strings.
VIDEO_DAY_KEY = ("video_hash", "partition_date")
# Compare each listing with those at these offsets, if they are within MAX_GAP_DAYS. Over a longer
# gap, a running total may have grown by any factor.
NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
MAX_GAP_DAYS = 4
# In log10 units. The ratio of two smaller counts, such as 0 likes to 0 views, is uninformative.
MIN_RATIO_SIZE = 1.5
# A normal distribution's 5th and 95th percentiles are TAIL_Z_SCORE deviations from its median.
PERCENTILES = [0.05, 0.5, 0.95]
TAIL_Z_SCORE = 1.645
# Standard deviation floor in log10 units, so noise in a mostly zero signal does not look extreme.
MIN_DEVIATION = 0.15
# Probability assumed for an anomaly flag that is never observed.
MIN_PROBABILITY = 1e-9
ANOMALY_SCORE_THRESHOLD = 6.0


@dataclass(frozen=True)
class DamageModel:
    """Baseline statistics: the `PERCENTILES` of each feature and the rate of each anomaly flag."""

    percentiles: dict[str, list[float] | None]
    shares: dict[str, float | None]

    @classmethod
    def fit(cls, listings: DataFrame) -> DamageModel:
        """Fit on one row per video and day, so that duplicates do not skew the baseline."""
        percentiles = [
            F.percentile_approx(feature, PERCENTILES, 1000).alias(name)
            for name, feature in _anomaly_features().items()
        ]
        flag_rates = [
            F.avg(F.col(name).cast("int")).alias(name) for name in _anomaly_flags()
        ]
        stats = listings.agg(F.struct(*percentiles), F.struct(*flag_rates)).first()
        return cls(*(struct.asDict() for struct in stats))

    def deviations(self) -> dict[str, Column]:
        """Return each signal's absolute z-score, or 0 for rows where the signal is absent."""
        z_scores = {}
        for name, feature in _anomaly_features().items():
            low, median, high = self.percentiles[name] or (0.0, 0.0, 0.0)
            low_std = max((median - low) / TAIL_Z_SCORE, MIN_DEVIATION)
            high_std = max((high - median) / TAIL_Z_SCORE, MIN_DEVIATION)
            delta = feature - median
            z_scores[name] = F.greatest(
                delta * (1 / high_std), delta * (-1 / low_std), F.lit(0.0)
            )
        for name, flag in _anomaly_flags().items():
            equivalent_z_score = sqrt(
                2 * log(1 / (self.shares[name] or MIN_PROBABILITY))
            )
            z_scores[name] = F.when(flag, equivalent_z_score).otherwise(0.0)
        return z_scores


def score_corrupt_rows(df: DataFrame) -> DataFrame:
    """Add `damage_score`, `main_signal` (its largest contributor) and `is_suspect` to every row."""
    scaled = df.withColumns(
        {"video_hash": F.when(all_not_null(*VIDEO_KEY), F.xxhash64(*VIDEO_KEY))}
        | {f"{name}_size": _log_magnitude(F.col(name)) for name in NUMERIC_COLUMNS}
    )
    listings = materialize(_aggregate_daily_listings(scaled))
    z_scores = DamageModel.fit(listings).deviations()
    range_cols = [
        f"{name}_{bound}" for name in NUMERIC_COLUMNS for bound in ("low", "high")
    ]
    neighbour_stats = listings.select(*VIDEO_DAY_KEY, *range_cols, "lone_listing")
    signals = salted_join(scaled, neighbour_stats, VIDEO_DAY_KEY).select(
        *df.columns, *[z_score.alias(name) for name, z_score in z_scores.items()]
    )
    score = F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores))
    max_position = F.array_position(F.array(*z_scores), F.greatest(*z_scores)).cast(
        "int"
    )
    main_signal = F.element_at(F.lit(list(z_scores)), max_position)
    scored = signals.select(
        *df.columns, score.alias("damage_score"), main_signal.alias("main_signal")
    )
    return scored.withColumn(
        "is_suspect", F.col("damage_score") >= ANOMALY_SCORE_THRESHOLD
    )


def _aggregate_daily_listings(df: DataFrame) -> DataFrame:
    """Aggregate log magnitudes and flags per video and day, adding neighbouring days' ranges."""
    magnitudes = [
        F.max(f"{name}_size").alias(f"{name}_size") for name in NUMERIC_COLUMNS
    ]
    flags = [
        F.some(flag.eqNullSafe(True)).alias(name)
        for name, flag in _invalid_value_flags().items()
    ]
    listings = (
        df.where(all_not_null(*LISTING_KEY))
        .groupBy(*VIDEO_DAY_KEY)
        .agg(*magnitudes, *flags)
    )
    day = F.col("partition_date")
    window = Window.partitionBy("video_hash").orderBy("partition_date")
    listing = F.struct(day, *[f"{name}_size" for name in NUMERIC_COLUMNS])
    lagged = {
        f"lag{offset}": F.lag(listing, offset).over(window)
        for offset in NEIGHBOUR_OFFSETS
    }
    gaps = {
        lag_col: F.abs(F.datediff(day, f"{lag_col}.partition_date"))
        for lag_col in lagged
    }
    nearby = {
        lag_col: F.when(gap <= MAX_GAP_DAYS, F.col(lag_col))
        for lag_col, gap in gaps.items()
    }
    ranges = {
        f"{name}_{bound}": bound_fn(*[f"{lag_col}.{name}_size" for lag_col in lagged])
        for name in NUMERIC_COLUMNS
        for bound, bound_fn in (("low", F.least), ("high", F.greatest))
    }
    return (
        listings.withColumns(lagged)
        .withColumns(nearby | {"lone_listing": F.coalesce(*lagged).isNull()})
        .withColumns(ranges)
        .drop(*lagged)
    )


def _anomaly_features() -> dict[str, Column]:
    """Return within-row ratios and each metric's distance from its neighbours' range, in log10."""
    features = {
        "likes_to_views": _log_ratio("likes_size", "views_size"),
        "views_to_subscribers": _log_ratio("views_size", "channel_subscribers_size"),
    }
    for name in NUMERIC_COLUMNS:
        clamped = F.least(F.greatest(f"{name}_size", f"{name}_low"), f"{name}_high")
        features[f"{name}_jump"] = F.col(f"{name}_size") - clamped
    return features


def _log_ratio(log_a: str, log_b: str) -> Column:
    return F.when(
        F.greatest(log_a, log_b) >= MIN_RATIO_SIZE, F.col(log_a) - F.col(log_b)
    )


def _anomaly_flags() -> dict[str, Column]:
    """Flag invalid values and videos listed once, which a shift into title or channel creates."""
    return _invalid_value_flags() | {"lone_listing": F.col("lone_listing")}


def _invalid_value_flags() -> dict[str, Column]:
    numeric_flags = {
        f"numeric_{name}": F.col(name).rlike(DECIMAL_PATTERN) for name in TEXT_COLUMNS
    }
    return numeric_flags | {
        f"null_{name}": F.col(name).isNull() for name in COUNT_COLUMNS
    }


def _log_magnitude(value: Column) -> Column:
    """Return log10(value + 1), or null if the value is negative, infinite or NaN."""
    return F.when(
        (value >= 0) & (value < float("inf")), F.log10(value + 1.0).cast("float")
    )
