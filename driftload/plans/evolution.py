"""Schema evolution: atomic column changes to the declared schema or to a stored table."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftload.control import create_local_df
from driftload.errors import ChangesetError, DailyFileNotFoundError
from driftload.operators.evolution import read_changesets
from driftload.plans.staging import stage_files
from driftload.schema import (
    SchemaChange,
    ChangeStep,
    plan_change,
    get_source_schema,
    add_metadata_columns,
    drop_lineage_columns,
)
from driftload.sinks.table import PublishedTable
from driftload.sinks.warehouse import Warehouse
from driftload.sources.raw_files import RawFiles

log = logging.getLogger(__name__)

# Key in the feed table's notes for columns dropped by a release but still present in the table.
PENDING_DELETES = "pending_deletes"


def release_change(warehouse: Warehouse, steps: Sequence[ChangeStep]) -> SchemaChange:
    """Update the declared schema. Readers see no change to the table until its next load.

    A full load then recreates the table, while an incremental load first calls `sync_table_schema`.
    """
    change = plan_change(warehouse.declared_schema(), steps)
    warehouse.declare_schema(change.schema)
    if change.deleted and (table := warehouse.table()).exists():
        pending_deletes = change.deleted.union(table.notes().get(PENDING_DELETES, []))
        table.redeclare(
            table.schema(), added=(), notes={PENDING_DELETES: sorted(pending_deletes)}
        )
    return change


def sync_table_schema(warehouse: Warehouse) -> PublishedTable:
    """Apply all released schema changes to the feed table and return it. Only metadata changes.

    A column that was dropped and re-added starts out null. Columns never declared are retained.
    """
    table = warehouse.feed_table()
    pending = _pending_schema_change(table, warehouse.declared_schema())
    if pending.added or pending.deleted:
        table.redeclare(
            add_metadata_columns(pending.schema), pending.added, {PENDING_DELETES: []}
        )
    return table


def evolve_table(table: PublishedTable, steps: Sequence[ChangeStep]) -> SchemaChange:
    """Atomically change a stored table's source columns without reading or writing any rows."""
    change = plan_change(get_source_schema(table.schema()), steps)
    table.redeclare(add_metadata_columns(change.schema), change.added)
    return change


def evolve_feed(warehouse: Warehouse, steps: Sequence[ChangeStep]) -> SchemaChange:
    """Evolve both the feed table and the declared schema, so incremental loads can continue.

    Pending released changes are applied too. If the job stops after updating the table but before
    the declared schema, daily loads are rejected until `release_change` brings them back in sync.
    """
    table = warehouse.feed_table()
    declared_schema = warehouse.declared_schema()
    pending = _pending_schema_change(table, declared_schema)
    change = plan_change(pending.schema, steps)
    added_columns = (pending.added | change.added).intersection(change.schema.names)
    table.redeclare(
        add_metadata_columns(change.schema), added_columns, {PENDING_DELETES: []}
    )
    source_schema = drop_lineage_columns(
        change.schema, {*declared_schema.names, *change.added}
    )
    warehouse.declare_schema(source_schema)
    return replace(change, schema=source_schema)


def rebuild_from_raw(
    daily_files: RawFiles,
    warehouse: Warehouse,
    steps: Sequence[ChangeStep],
    now: datetime | None = None,
) -> PublishedTable:
    """Change the schema and reload every day, backfilling new columns from the raw files.

    The rebuild is rejected if a stored partition has no raw file. The declared schema is updated
    last, so it still matches the table if the load fails.
    """
    change = plan_change(warehouse.declared_schema(), steps)
    table = warehouse.table()
    daily_files = daily_files.settled()
    if missing_days := set(table.partitions()) - set(daily_files.days()):
        raise DailyFileNotFoundError(
            f"{len(missing_days)} days of the table have no file to rebuild from"
        )
    table.replace(stage_files(daily_files, table, change.schema, now=now))
    warehouse.declare_schema(change.schema)
    return table


def replay_changesets(requests_df: DataFrame, table: PublishedTable) -> None:
    """Apply changesets in order, entirely skipping any that is invalid for the schema at that point.

    Only the final schema is committed. Each outcome is logged in the table's notes, and changesets
    already in the log are not reprocessed.
    """
    schema = get_source_schema(table.schema())
    added_columns = set()
    entries = list(table.notes().get("changesets", []))
    processed_ids = {entry["changeset_id"] for entry in entries}
    for changeset in read_changesets(requests_df):
        if changeset.changeset_id in processed_ids:
            continue
        entry = {"changeset_id": changeset.changeset_id, "refusal": None, "added": []}
        try:
            change = plan_change(schema, changeset.steps)
        except ChangesetError as exc:
            log.info("changeset %d is refused: %s", changeset.changeset_id, exc)
            entry["refusal"] = str(exc)
        else:
            schema = change.schema
            entry["added"] = sorted(change.added)
            added_columns |= change.added
        entries.append(entry | {"columns": schema.names})
    table.redeclare(
        add_metadata_columns(schema),
        added_columns & set(schema.names),
        {"changesets": entries},
    )


def read_changeset_log(table: PublishedTable) -> DataFrame:
    """Return each replayed changeset's rejection reason or added columns, and resulting schema."""
    rows = []
    version = 0
    for entry in table.notes().get("changesets", []):
        rejection_reason = entry["refusal"]
        version += rejection_reason is None
        rows.append(
            (
                entry["changeset_id"],
                rejection_reason,
                entry["added"],
                version,
                entry["columns"],
            )
        )
    log_schema = (
        "changeset_id bigint, refusal string, added array<string>,"
        " schema_version int, source_columns array<string>"
    )
    return create_local_df(table.spark, rows, log_schema)


def _pending_schema_change(
    table: PublishedTable, declared_schema: StructType
) -> SchemaChange:
    """Return the released changes not yet applied to the table's source columns."""
    deleted_columns = frozenset(table.notes().get(PENDING_DELETES, []))
    retained = {
        field.name: field
        for field in get_source_schema(table.schema())
        if field.name not in deleted_columns
    }
    undeclared = (
        field for field in retained.values() if field.name not in declared_schema.names
    )
    added_columns = frozenset(declared_schema.names).difference(retained)
    return SchemaChange(
        StructType([*declared_schema, *undeclared]), added_columns, deleted_columns
    )
