"""Dry-run a schema change against the test file before releasing it.

A change must be applied to the declared schema, the test file and the expected rows together. If
any of them is missed, the acceptance check can fail or pass for the wrong reason.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.errors import DailyFileNotFoundError, VerificationError
from driftload.functions.dates import parse_batch_date
from driftload.functions.fields import join_fields
from driftload.functions.routing import PRODUCTION, TEST
from driftload.operators.binding import (
    BindingMode,
    raw_field_value,
    split_records,
    with_header_positions,
)
from driftload.plans.acceptance import AcceptanceReport, run_acceptance_check
from driftload.plans.evolution import evolve_feed
from driftload.schema import SchemaChange, ChangeStep, plan_change
from driftload.sinks.raw_bucket import write_daily_files
from driftload.sinks.warehouse import Warehouse
from driftload.sources.raw_files import RawFiles


@dataclass(frozen=True)
class DryRunResult:
    """Result of a schema change dry run. `unproven` lists added columns with no non-null values."""

    production: Warehouse
    steps: Sequence[ChangeStep]
    check: AcceptanceReport
    unproven: list[str]

    @property
    def passed(self) -> bool:
        return self.check.passed and not self.unproven

    def release(
        self,
        apply: Callable[[Warehouse, Sequence[ChangeStep]], SchemaChange] = evolve_feed,
    ) -> SchemaChange:
        """Apply the steps to production, or raise `VerificationError` if the dry run failed."""
        if self.unproven:
            raise VerificationError(
                f"no sample fits the type of {', '.join(self.unproven)}"
            )
        if not self.check.passed:
            raise VerificationError(f"the rehearsal {self.check}")
        return apply(self.production, self.steps)


def rewrite_files(
    daily_files: RawFiles,
    change: SchemaChange,
    samples: Mapping[str, str],
    location: str,
) -> None:
    """Write daily files to a new bucket as they would be delivered after the schema change.

    Fields are mapped by header name and keep their raw text, even if it is unparsable. Each added
    column is filled with its sample value.
    """
    field_values = [
        (
            F.lit(samples[name])
            if name in change.added
            else raw_field_value(index, BindingMode.NAME)
        )
        for index, name in enumerate(change.schema.names)
    ]
    header = F.lit(",".join(change.schema.names))
    lines_df = split_records(
        with_header_positions(daily_files, change.schema), numbered=True
    ).withColumns({"line_text": join_fields(field_values), "header_line": header})
    write_daily_files(daily_files.with_columns(header_line=header), lines_df, location)


def dry_run_schema_change(
    test_bucket: RawFiles,
    ver_date: str,
    expected_df: DataFrame,
    steps: Sequence[ChangeStep],
    samples: Mapping[str, str],
    warehouse: Warehouse,
    location: str,
) -> DryRunResult:
    """Run the acceptance check with the schema that production would have after a changeset.

    The test schema, test file and expected rows are updated first. `samples` maps each added column
    to a value in the supplier's format. A sample that is missing or does not match the declared
    type loads as null and fails the dry run. The rewritten file is left at `location`. The
    production schema and table are not modified.
    """
    prod_warehouse, test_warehouse = map(warehouse.for_environment, (PRODUCTION, TEST))
    change = plan_change(prod_warehouse.declared_schema(), steps)
    samples = {name: samples.get(name, "") for name in sorted(change.added)}
    daily_files = test_bucket.of_day(parse_batch_date(ver_date))
    if not daily_files.days():
        raise DailyFileNotFoundError(f"there is no test file for {ver_date}")
    rewrite_files(daily_files, change, samples, location)
    test_warehouse.declare_schema(change.schema)
    sample_columns = {name: F.lit(text) for name, text in samples.items()}
    report = run_acceptance_check(
        warehouse.spark,
        location,
        warehouse.location,
        ver_date,
        expected_df.drop(*change.deleted).withColumns(sample_columns),
        BindingMode.POSITION,
        warehouse.base_database,
    )
    non_null_counts = (
        test_warehouse.table().read().agg(F.array(*map(F.count, samples))).first()[0]
    )
    all_null_columns = [
        name for name, count in zip(samples, non_null_counts, strict=True) if not count
    ]
    return DryRunResult(prod_warehouse, steps, report, all_null_columns)
