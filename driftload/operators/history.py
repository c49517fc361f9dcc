"""Load history: point-in-time table snapshots and the changes made by each rerun."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.control import distinct_days, is_in, join_by_id, cache_small_table
from driftload.functions.aggregates import max_row_per_group, all_not_null, row_count
from driftload.functions.dates import parse_ver_date, utc_literal
from driftload.operators.diff import diff_rows
from driftload.schema import VIDEO_KEY
from driftload.scratch import materialize

# Run ids are not issued in time order; they only break ties.
RUN_ORDER = ("run_at", "run_id")
SUCCEEDED = "SUCCEEDED"
RUNNING = "RUNNING"
# Retention verdicts for runs whose rows are not needed by any read at or after the cutoff.
REMOVABLE_VERDICTS = ("orphan", "failed", "expired")


@dataclass(frozen=True)
class LoadHistory:
    """The run log and the rows written by each run, keyed by `run_id`.

    Queries select runs from the log first and apply them as a filter on the rows, which enables
    pruning when the history is stored by run. `is_clustered` indicates that each run's rows are
    colocated, which avoids a shuffle on write.
    """

    runs: DataFrame
    rows: DataFrame
    is_clustered: bool = False

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.rows.columns if name != "run_id"]

    def good_runs(self, until: datetime | None = None) -> DataFrame:
        """Return successful runs with a valid `partition_date`, up to and including `until`."""
        dated_runs = self.runs.withColumn(
            "partition_date", parse_ver_date(F.col("ver_date"))
        )
        successful_runs = dated_runs.where(
            (F.col("run_state") == SUCCEEDED) & all_not_null("partition_date")
        )
        return (
            successful_runs
            if until is None
            else successful_runs.where(F.col("run_at") <= utc_literal(until))
        )

    def latest_runs(self, until: datetime | None = None) -> DataFrame:
        """Return the latest successful run for each date."""
        return max_row_per_group(self.good_runs(until), ["partition_date"], RUN_ORDER)

    def rows_of(self, runs: DataFrame) -> DataFrame:
        """Return rows of successful `runs` (one per date), ending in `partition_date`, `run_id`."""
        joined_df = join_by_id(
            self.rows,
            cache_small_table(runs.select("run_id", "partition_date")),
            "run_id",
        )
        return joined_df.select(*self.value_columns, "partition_date", "run_id")


def run_has_column(column_name: str) -> Column:
    """Return whether a run's source columns include the column. Never null."""
    return F.array_contains("source_columns", column_name).eqNullSafe(True)


def replaced_table_as_of(history: LoadHistory, moment: datetime) -> DataFrame:
    """Return the snapshot as of `moment` when each successful run overwrites the whole table."""
    return history.rows_of(
        history.good_runs(moment).orderBy(*map(F.desc, RUN_ORDER)).limit(1)
    )


def accumulated_table_as_of(history: LoadHistory, moment: datetime) -> DataFrame:
    """Return the snapshot as of `moment` when each successful run overwrites its date partition."""
    return history.rows_of(history.latest_runs(moment))


def mask_deleted_column_values(history: LoadHistory) -> DataFrame:
    """Return the rows of all successful runs, treating a re-added column as a new column.

    A value is set to null unless its run came after the last run that lacked the column.
    """
    successful_runs = history.good_runs()
    columns = history.value_columns
    sort_key = F.struct(*RUN_ORDER)
    last_absences = [F.max(F.when(~run_has_column(name), sort_key)) for name in columns]
    run_masks = successful_runs.withColumn(
        "absences", successful_runs.agg(F.array(*last_absences)).scalar()
    ).select(
        "run_id",
        "partition_date",
        F.transform("absences", lambda last: last.isNull() | (last < sort_key)).alias(
            "_shown"
        ),
    )
    masked_columns = [
        F.when(F.col("_shown")[i], F.col(name)).alias(name)
        for i, name in enumerate(columns)
    ]
    joined_df = join_by_id(history.rows, materialize(run_masks), "run_id")
    return joined_df.select("run_id", *masked_columns, "partition_date")


def column_lifetimes(history: LoadHistory) -> DataFrame:
    """Return each span of consecutive successful runs that declared a column, with its value count.

    `deleted_at` is the time of the next successful run, which lacked the column. Rows are
    pre-aggregated to counts per run, so only the run log is sorted.
    """
    columns = history.value_columns
    counts = history.rows.groupBy("run_id").agg(
        F.array(*map(F.count, columns)).alias("counts")
    )
    column_window = Window.partitionBy("column_name").orderBy(*RUN_ORDER)
    is_declared = F.array_contains("source_columns", F.col("column_name")).eqNullSafe(
        True
    )
    return (
        history.good_runs()
        .join(counts, "run_id", "left")
        .select("*", F.posexplode(F.lit(columns)).alias("place", "column_name"))
        .withColumn("earlier_absences", F.count_if(~is_declared).over(column_window))
        .withColumn("next_run_at", F.lead("run_at").over(column_window))
        .where(is_declared)
        .groupBy("column_name", "earlier_absences")
        .agg(
            F.min_by("run_id", F.struct(*RUN_ORDER)).alias("first_run_id"),
            F.min("run_at").alias("added_at"),
            F.max_by("next_run_at", F.struct(*RUN_ORDER)).alias("deleted_at"),
            row_count().alias("run_count"),
            F.zeroifnull(F.sum(F.get("counts", "place"))).alias("value_count"),
        )
        .drop("earlier_absences")
    )


def diff_against_history(history: LoadHistory, published_df: DataFrame) -> DataFrame:
    """Diff published rows against each date's latest successful run, skipping dates without one."""
    runs = cache_small_table(history.latest_runs().select("partition_date", "run_id"))
    expected_df = history.rows_of(runs).drop("run_id")
    return diff_rows(
        expected_df, published_df.where(is_in("partition_date", distinct_days(runs)))
    )


def build_change_feed(history: LoadHistory) -> DataFrame:
    """Return the videos each rerun inserted, deleted or updated since the date's previous run.

    A run's rows are the new side of its own comparison and the old side of the next one. Both
    sides are compared in one aggregation, so the history is shuffled once and needs no self-join.
    """
    date_window = Window.partitionBy("partition_date").orderBy(*RUN_ORDER)
    rerun_id = F.when(F.row_number().over(date_window) > 1, F.col("run_id"))
    run_roles = (
        history.good_runs()
        .withColumns({"as_new": rerun_id, "as_old": F.lead("run_id").over(date_window)})
        .unpivot(["run_id", "partition_date"], ["as_new", "as_old"], "role", "rerun_id")
        .where(all_not_null("rerun_id"))
    )
    is_new = F.col("role") == "as_new"
    metrics = {
        f"{side}_{name}": F.max(F.when(side_filter, F.col(name)))
        for name in ("views", "likes")
        for side, side_filter in (("old", ~is_new), ("new", is_new))
    }
    is_unchanged = metrics["old_views"].eqNullSafe(metrics["new_views"])
    is_unchanged &= metrics["old_likes"].eqNullSafe(metrics["new_likes"])
    change_kind = (
        F.when(F.every(is_new), "insert")
        .when(F.every(~is_new), "delete")
        .when(~is_unchanged, "update")
    )
    return (
        join_by_id(
            history.rows.where(all_not_null(*VIDEO_KEY)),
            materialize(run_roles),
            "run_id",
        )
        .groupBy(F.col("rerun_id").alias("run_id"), "partition_date", *VIDEO_KEY)
        .agg(
            change_kind.alias("change_kind"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .where(all_not_null("change_kind"))
    )


def classify_runs_for_retention(
    history: LoadHistory, row_counts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return a `verdict` for each run in the log or `row_counts`, plus the `row_counts` columns.

    A successful run with a valid date is 'expired' if it was superseded at or before the cutoff,
    and 'kept' otherwise. All other runs are 'orphan' (not in the log), 'running' or 'failed'.
    """
    sort_key = F.struct(*RUN_ORDER)
    latest_at_cutoff = history.latest_runs(cutoff).select(
        "partition_date", sort_key.alias("in_force")
    )
    retention_status = (
        F.when(sort_key < F.col("in_force"), "expired").otherwise("kept").alias("fate")
    )
    retention_df = (
        history.good_runs()
        .join(latest_at_cutoff, "partition_date", "left")
        .select("run_id", retention_status)
    )
    verdict = (
        F.when(F.col("run_state").isNull(), "orphan")
        .when(F.col("run_state") == RUNNING, "running")
        .otherwise(F.coalesce("fate", F.lit("failed")))
    )
    runs = history.runs.join(retention_df, "run_id", "left").join(
        row_counts, "run_id", "full"
    )
    return runs.select(
        "run_id", verdict.alias("verdict"), *row_counts.drop("run_id").columns
    )
