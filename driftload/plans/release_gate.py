"""Release a schema change only if a supplier-delivered file loads correctly with the new schema.

A dry run rewrites the test file to match the change. This gate uses the file as delivered, so it
also catches mismatches with the supplier's data: a declared type that the values do not match, or
a column declared at a different position than it has in the file.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftload.control import create_local_df
from driftload.errors import ChangesetError
from driftload.functions.fields import is_unparsable
from driftload.functions.routing import PRODUCTION, TEST
from driftload.operators.binding import (
    BindingMode,
    raw_field_value,
    read_rows,
    split_records,
    with_header_positions,
)
from driftload.plans.acceptance import check_daily_load
from driftload.plans.evolution import evolve_feed
from driftload.schema import (
    SchemaChange,
    ChangeStep,
    build_schema,
    plan_change,
    get_source_schema,
    drop_lineage_columns,
)
from driftload.sinks.warehouse import Warehouse
from driftload.sources.raw_files import RawFiles

log = logging.getLogger(__name__)

INVALID = "invalid"
BLOCKED = "blocked"
RELEASED = "released"
DECISIONS_TABLE = "release_decisions"
DECISION_SCHEMA = (
    "change_no int, verdict string, reason string, missing_count bigint, unparsable_count bigint,"
    " column_list string, stored_count bigint"
)


class ReleaseDecision(NamedTuple):
    """Outcome of the release gate. Invalid changes are never tested, so their counts are None."""

    verdict: str
    reason: str
    missing_count: int | None = None
    unparsable_count: int | None = None


def run_release_gate(
    steps: Sequence[ChangeStep],
    test_bucket: RawFiles,
    day: date,
    expected_df: DataFrame,
    warehouse: Warehouse,
) -> ReleaseDecision:
    """Validate a change, test it on a day's test file, and apply it to production if it passes.

    It passes if loading the file by position yields exactly the rows in `expected_df` (given as
    strings), and every value in an added column parses as its declared type. A missing test file
    raises an error. Each decision is recorded in `release_decisions`.
    """
    prod_warehouse = warehouse.for_environment(PRODUCTION)
    try:
        change = plan_change(prod_warehouse.declared_schema(), steps)
    except ChangesetError as error:
        decision = ReleaseDecision(INVALID, str(error))
    else:
        test_warehouse = warehouse.for_environment(TEST)
        test_warehouse.declare_schema(change.schema)
        try:
            decision = _evaluate_change(
                change, test_bucket.of_day(day), day, expected_df, test_warehouse
            )
            if decision.verdict == RELEASED:
                evolve_feed(prod_warehouse, steps)
        finally:
            # Resync with production so later test loads never use an unreleased schema.
            test_warehouse.declare_schema(prod_warehouse.declared_schema())
    _record_decision(decision, prod_warehouse)
    return decision


def read_expected_rows_by_name(
    daily_files: RawFiles, column_names: Iterable[str]
) -> DataFrame:
    """Read the expected rows as strings by header name, assuming the file's header is correct."""
    string_schema = build_schema(**dict.fromkeys(column_names, "StringType"))
    return read_rows(daily_files, string_schema, BindingMode.NAME, ["partition_date"])


def release_decisions(warehouse: Warehouse) -> DataFrame:
    """Return every decision with its reason and the resulting production columns and row count."""
    return (
        warehouse.for_environment(PRODUCTION)
        .table(DECISIONS_TABLE, partition_by=None)
        .read()
    )


def _evaluate_change(
    change: SchemaChange,
    test_file: RawFiles,
    day: date,
    expected_df: DataFrame,
    test_warehouse: Warehouse,
) -> ReleaseDecision:
    """Run the acceptance check and count unparsable values in the added columns.

    Unparsable values are null on both sides of the comparison, so they need a separate count.
    """
    report = check_daily_load(
        test_file, test_warehouse, day, expected_df, BindingMode.POSITION
    )
    added_schema = StructType(
        [field for field in change.schema if field.name in change.added]
    )
    unparsable_counts = _count_unparsable_fields(test_file, added_schema)
    type_errors = [
        f"{count} values of {name} do not fit its type"
        for name, count in unparsable_counts.items()
    ]
    verdict = RELEASED if report.passed and not unparsable_counts else BLOCKED
    reason = "; ".join([*type_errors, f"the comparison {report}"])
    return ReleaseDecision(
        verdict, reason, report.missing_count, sum(unparsable_counts.values())
    )


def _count_unparsable_fields(files: RawFiles, schema: StructType) -> dict[str, int]:
    """Count unparsable values per column, matching by header name and omitting zero counts."""
    if not schema:
        return {}
    count_exprs = (
        F.count_if(
            is_unparsable(raw_field_value(index, BindingMode.NAME), field.dataType)
        )
        for index, field in enumerate(schema)
    )
    counts = (
        split_records(with_header_positions(files, schema)).agg(*count_exprs).first()
    )
    return {
        name: count for name, count in zip(schema.names, counts, strict=True) if count
    }


def _record_decision(decision: ReleaseDecision, prod_warehouse: Warehouse) -> None:
    decisions_table = prod_warehouse.table(DECISIONS_TABLE, partition_by=None)
    change_no = decisions_table.notes().get("changes", 0) + 1
    feed_df = prod_warehouse.feed_table().read()
    source_schema = drop_lineage_columns(
        get_source_schema(feed_df.schema), prod_warehouse.declared_schema().names
    )
    entry = (change_no, *decision, ",".join(source_schema.names), feed_df.count())
    entry_df = create_local_df(prod_warehouse.spark, [entry], DECISION_SCHEMA)
    decisions_table.append(
        decisions_table.stage(entry_df, rebalance=False), {"changes": change_no}
    )
    log.info("change %d is %s: %s", change_no, decision.verdict, decision.reason)
