"""Filter out documents that are statistical outliers for their language and source.

Fixed thresholds do not generalize across sources: symbols that indicate spam on a forum are normal
in source code. Each document's vector of statistics is therefore compared with a robust estimate of
its peer group's distribution. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.llm.columns import text_or_empty, row_struct
from driftload.llm.robust_covariance import Estimates, chi_square_quantile, fit_groups
from driftload.llm.text_statistics import text_counts
from driftload.scratch import materialize

# Maps each variance-stabilized statistic to its minimum standard deviation. Without this floor,
# a single duplicate line would be an outlier in a source where most documents have none.
STATISTICS = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.18,
    "asin(sqrt(n_repeat_words / n_words))": 0.18,
}
# Peer group levels in fallback order, from most to least specific.
PEER_GROUP_LEVELS = ("source", "language", "corpus")


@dataclass(frozen=True)
class QualityRules:
    """Fixed length and repetition thresholds, plus the chi-square quantile for rejecting outliers."""

    min_words: int = 50
    max_repeat_percent: int = 50
    quantile: float = 0.999
    min_peers: int = 50


def evaluate_quality(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return `passthrough_cols`, the `text_counts` fields and the quality check results for each row.

    `base_failed` marks documents that violate a fixed threshold, including null or empty text. The
    rest get a Mahalanobis `distance` from their `peers` and are `kept` unless they are outliers.

    Peers are documents with the same `lang` and `source`, using null-safe equality. Groups smaller
    than `min_peers` fall back to the language, then to the whole corpus. If the corpus is also too
    small, distances are null and only the fixed thresholds apply. Peers are deduplicated by their
    statistics so that duplicates cannot skew the estimate; each duplicate still gets its own row
    with the same result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    evaluated_df = _apply_quality_rules(docs, F.struct(*passthrough_cols), rules)
    distance = F.sqrt("distance").alias("distance")
    return evaluated_df.select(
        "carried.*", "counts.*", "base_failed", "kept", distance, "peers"
    )


def drop_outliers(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    return (
        _apply_quality_rules(docs, row_struct(docs), rules)
        .where("kept")
        .select("carried.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    """Apply the rules, materializing text counts once alongside `passthrough` to avoid shuffling it."""
    groups = F.array(_group_id("lang", "source"), _group_id("lang"), _group_id())
    counts = text_counts(text_or_empty())
    counts_df = materialize(
        docs.select(
            passthrough.alias("carried"), groups.alias("groups"), counts.alias("counts")
        )
    )
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    vector = F.array(
        *(
            F.expr(statistic) / min_stddev
            for statistic, min_stddev in STATISTICS.items()
        )
    )
    features_df = (
        counts_df.select("*", "counts.*")
        .withColumn("base_failed", too_short | repetitive | (F.col("n_words") == 0))
        .withColumn("vector", F.when(~F.col("base_failed"), vector))
    )
    estimates = _select_peer_estimates(
        features_df.where(~F.col("base_failed")), rules.min_peers
    )
    distances_df = estimates.measure(
        features_df.withColumn("group", F.col("groups")[0]), "left"
    )
    is_outlier = F.col("distance") > chi_square_quantile(
        rules.quantile, len(STATISTICS)
    )
    return distances_df.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    )


def _select_peer_estimates(features_df: DataFrame, min_peers: int) -> Estimates:
    """For each language and source, select the estimate of the most specific group with enough peers."""
    vectors_df = features_df.select(
        F.explode("groups").alias("group"), "vector"
    ).distinct()
    estimates = fit_groups(materialize(vectors_df), len(STATISTICS), min_peers)
    candidates_df = (
        features_df.select("groups")
        .distinct()
        .select(
            F.col("groups")[0].alias("own"),
            F.posexplode("groups").alias("width", "group"),
        )
    )
    peer_level = F.lit(list(PEER_GROUP_LEVELS))[F.col("width")].alias("peers")
    selected_df = materialize(
        candidates_df.join(estimates.table, "group")
        .groupBy("own")
        .agg(
            F.min_by(F.struct("center", "precision", peer_level), "width").alias(
                "estimate"
            )
        )
        .select(F.col("own").alias("group"), "estimate.*")
    )
    return Estimates(selected_df, selected_df.count(), len(STATISTICS))


def _group_id(*col_names: str) -> Column:
    values = F.array(*(F.col(name).cast("string") for name in col_names)).cast(
        "array<string>"
    )
    return F.xxhash64(F.to_json(values))
