"""Schema evolution: assess the impact of column changes and backfill newly added columns."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.control import create_local_df
from driftload.errors import ChangesetError
from driftload.functions.aggregates import all_not_null
from driftload.operators.conform import conform_to_schema
from driftload.operators.skew import salted_join
from driftload.schema import VIDEO_KEY, ChangeStep, plan_change, get_source_schema

VERDICT_SCHEMA = (
    "changeset_id bigint, accepted boolean, bad_step bigint, column_list string,"
    " deleted array<string>"
)


@dataclass(frozen=True)
class Changeset:
    """Schema change steps that are applied atomically, with their step numbers from the request."""

    changeset_id: int
    step_numbers: list[int]
    steps: list[ChangeStep]


def read_changesets(requests: DataFrame) -> Iterator[Changeset]:
    """Yield the requested changesets in order.

    Changesets are handwritten statements rather than bulk data, so they are validated on the
    driver by the same `plan_change` that validates changes to the table itself.
    """
    sorted_rows = requests.orderBy("changeset_id", "step_no").toLocalIterator()
    for changeset_id, group in groupby(sorted_rows, lambda row: row.changeset_id):
        rows = list(group)
        steps = [
            ChangeStep(
                row.change_kind, row.column_name, row.type_name, row.after_column
            )
            for row in rows
        ]
        yield Changeset(changeset_id, [row.step_no for row in rows], steps)


def assess_changeset_impact(requests: DataFrame, df: DataFrame) -> DataFrame:
    """Validate each changeset independently and report its resulting columns and data loss.

    Data loss for all changesets is computed in a single scan of the columns they would delete.
    """
    source_schema = get_source_schema(df.schema)
    results = []
    deleted_column_sets = {()}
    for changeset in read_changesets(requests):
        try:
            plan = plan_change(source_schema, changeset.steps)
        except ChangesetError as exc:
            bad_step = changeset.step_numbers[exc.step_index]
            results.append((changeset.changeset_id, False, bad_step, None, None))
        else:
            deleted = tuple(sorted(plan.deleted))
            column_list = ",".join(plan.schema.names)
            deleted_column_sets.add(deleted)
            results.append((changeset.changeset_id, True, None, column_list, deleted))
    losses_df = df.agg(
        F.array(*map(_data_loss_agg, sorted(deleted_column_sets))).alias("losses")
    )
    results_df = create_local_df(df.sparkSession, results, VERDICT_SCHEMA)
    return results_df.join(
        losses_df.select(F.inline("losses")), "deleted", "left"
    ).drop("deleted")


def earliest_value(column: str) -> Column:
    """Return an aggregate for the earliest non-null value by date, taking the smallest on ties."""
    dated_value = F.when(
        all_not_null("partition_date", column), F.struct("partition_date", column)
    )
    return F.min(dated_value)[column]


def backfill_column(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Fill a column's nulls with the same video's earliest value and mark filled rows in `flag`.

    Only rows eligible for backfill are joined, and the join is salted to handle skewed video keys.
    """
    earliest_values = (
        df.where(all_not_null(*VIDEO_KEY, "partition_date", column))
        .groupBy(*VIDEO_KEY)
        .agg(earliest_value(column).alias(column))
    )
    is_fillable = F.col(column).isNull() & all_not_null(*VIDEO_KEY)
    filled_df = salted_join(
        df.where(is_fillable).drop(column), earliest_values, VIDEO_KEY
    )
    unchanged_df = df.where(~is_fillable).withColumn(flag, F.lit(False))
    return unchanged_df.unionByName(filled_df.withColumn(flag, all_not_null(column)))


def promote_rescued_columns(
    records: DataFrame, rescued_df: DataFrame, steps: Sequence[ChangeStep]
) -> DataFrame:
    """Apply schema changes to typed records and populate added columns from rescued values.

    Both tables identify a record by `file_id` and `line_no`, so no raw file is read and the join
    key is not skewed. If a record has several values for one column name, the first is used.
    """
    record_key = ["file_id", "line_no"]
    plan = plan_change(records.drop(*record_key).schema, steps)
    evolved_df = records.drop(*plan.deleted)
    name_col = F.col("column_name")
    if added_columns := sorted(plan.added):
        indexed_value = F.struct("field_no", "field_text")
        first_values = [
            F.min(F.when(name_col == name, indexed_value))["field_text"].alias(name)
            for name in added_columns
        ]
        pivoted_df = (
            rescued_df.where(name_col.isin(added_columns))
            .groupBy(*record_key)
            .agg(*first_values)
        )
        evolved_df = evolved_df.join(pivoted_df, record_key, "left")
    return conform_to_schema(
        evolved_df, StructType([*records.select(*record_key).schema, *plan.schema])
    )


def _data_loss_agg(deleted: tuple[str, ...]) -> Column:
    """Return an aggregate counting the values lost and rows affected by deleting these columns."""
    non_null_count = sum((all_not_null(name).cast("int") for name in deleted), F.lit(0))
    return F.struct(
        F.lit(list(deleted)).cast("array<string>").alias("deleted"),
        F.zeroifnull(F.sum(non_null_count)).alias("values_lost"),
        F.count_if(non_null_count > 0).alias("rows_affected"),
    )
