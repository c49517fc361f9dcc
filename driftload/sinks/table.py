"""Atomically published tables: stage to a new directory, validate, then commit to the catalog.

Overwriting Parquet in place loses the existing data if the write fails. Staging the data before
registering it means that:

* changes are atomic for readers, even across multiple date partitions;
* a job can read the table it is about to replace, and validate its output before committing;
* adding or dropping a column does not rewrite any data.

Spark handles all reads, writes and partition pruning. The table definition is also persisted next
to the data, so the table can be re-registered in a session without a metastore or after a crash
mid-commit. Each table supports only one writer at a time.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from driftload.errors import DriftloadError
from driftload.filesystem import OwnedDirectory, VersionedDocument, StoragePath
from driftload.functions.aggregates import row_count
from driftload.sinks.registration import (
    NULL_PARTITION,
    CatalogEntry,
    PartitionChange,
    ColumnMapping,
    TableDefinition,
)

PartitionValue = date | int | None
CommitMetadata = Mapping[str, Any] | None

# The view filters out replaced directories with one predicate per commit. Beyond this limit, the
# external table is recreated without those directories.
MAX_CONDITIONS = 64
# Commits normally persist only a delta. Periodic checkpoints bound log replay in a new session.
CHECKPOINT_INTERVAL = 128


@dataclass(frozen=True)
class StagedRows:
    """Rows that are fully written but not yet visible to readers."""

    spark: SparkSession
    folder: OwnedDirectory
    columns: ColumnMapping
    partitions: list[str]
    row_count: int

    def read(self) -> DataFrame:
        stored_df = self.spark.read.schema(self.columns.stored_ddl()).parquet(
            str(self.folder)
        )
        return stored_df.select(*self.columns.stored_names()).toDF(*self.columns.types)

    def only(self, values: Iterable[PartitionValue]) -> Self:
        """Return a copy of this staged write that publishes only the given partitions."""
        selected = set(map(_format_partition_value, values))
        return replace(
            self, partitions=[value for value in self.partitions if value in selected]
        )

    def discard(self) -> None:
        self.folder.remove()


class PublishedTable:
    """A Snappy Parquet catalog table, optionally partitioned by a date or integer column.

    Writes support schema evolution. Columns missing from incoming rows read as null. New columns
    are added to the table in the same commit and read as null for existing rows.

    `notes` is commit metadata: small JSON values, such as job progress, committed with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        folder: StoragePath,
        partition_by: str | None,
    ):
        self.spark = spark
        self.folder = folder
        self._entry = CatalogEntry(spark, database, name, str(folder))
        self._saved = VersionedDocument(folder / "_registrations")
        self._known = TableDefinition(partition_by)
        self._own_writes: dict[str, OwnedDirectory] = {}
        self._outdated: set[str] = set()

    @property
    def full_name(self) -> str:
        return self._entry.view

    def exists(self) -> bool:
        return self._current().number > 0

    def schema(self) -> StructType:
        return self.read().schema

    def notes(self) -> dict[str, Any]:
        return dict(self._current().notes)

    def read(self) -> DataFrame:
        self._existing()
        return self.spark.table(self.full_name)

    def read_with_files(self) -> DataFrame:
        """Read the table with a trailing `_metadata` column giving each row's file and position."""
        current = self._existing()
        stored_df = self.spark.table(self._entry.external_table(current)).where(
            current.visible()
        )
        df = stored_df.select(*current.columns.stored_names(), "_metadata")
        return df.toDF(*current.columns.types, "_metadata")

    def partitions(self) -> list[PartitionValue]:
        """Return the values of all non-empty partitions without scanning any data."""
        current = self._in_own_folders()
        is_date_partitioned = current.columns.types.get(current.partition_by) == "date"
        parse = date.fromisoformat if is_date_partitioned else int
        return [
            None if name == NULL_PARTITION else parse(name)
            for name in sorted(current.writes)
        ]

    def stage(
        self, rows: DataFrame, rebalance: bool = True, rows_per_file: int = 0
    ) -> StagedRows:
        """Write rows to a new staging directory and count them in the same pass.

        Rebalancing coalesces small partitions into fewer files and splits skewed ones across
        tasks. The shuffle can be skipped for single-partition or already clustered data.
        """
        current = self._current()
        partition_by = [current.partition_by] if current.partition_by else []
        columns = current.columns_for(rows.schema)
        folder = self.folder.new_folder("write")
        observation = Observation()
        df = rows.hint("rebalance", *partition_by) if rebalance else rows
        output_df = df.toDF(*columns.stored_names()).observe(
            observation, row_count().alias("rows")
        )
        with folder.removed_on_failure():
            writer = output_df.write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(str(folder), partitionBy=partition_by, compression="snappy")
        rows_written = observation.get["rows"]
        if partition_by:
            partitions = [
                name.partition("=")[2] for name in folder.names() if "=" in name
            ]
        else:
            partitions = [NULL_PARTITION] if rows_written else []
        return StagedRows(self.spark, folder, columns, partitions, rows_written)

    def create_if_absent(self, schema: StructType) -> None:
        current = self._current()
        if not current.number:
            self._publish(replace(current, columns=current.columns_for(schema)))

    def adopt(self, location: str, schema: StructType) -> None:
        """Register existing unpartitioned Parquet data as this table without copying it.

        The table then supports reads and schema changes, but its data can only be replaced in full.
        """
        definition = TableDefinition(
            self._current().partition_by,
            ColumnMapping().for_schema(schema),
            adopted=str(StoragePath(self.spark, location)),
            names_in_files=sorted(schema.names),
        )
        self._publish(definition)

    def replace(
        self, rows: DataFrame | StagedRows, notes: CommitMetadata = None
    ) -> StagedRows:
        """Overwrite the table's data, schema and commit metadata."""
        staged = self._staged(rows)
        self._publish(TableDefinition(self._current().partition_by), staged, notes)
        return staged

    def replace_partitions(
        self,
        rows: DataFrame | StagedRows,
        cleared: Iterable[PartitionValue] = (),
        notes: CommitMetadata = None,
    ) -> StagedRows:
        """Overwrite the partitions present in `rows` and drop any others listed in `cleared`."""
        staged = self._staged(rows)
        partitions_to_clear = [
            *staged.partitions,
            *map(_format_partition_value, cleared),
        ]
        self._publish(self._in_own_folders(), staged, notes, partitions_to_clear)
        return staged

    def append(
        self, rows: DataFrame | StagedRows, notes: CommitMetadata = None
    ) -> StagedRows:
        staged = self._staged(rows)
        self._publish(self._in_own_folders(), staged, notes)
        return staged

    def drop_partitions(self, values: Iterable[PartitionValue]) -> None:
        self._existing()
        self._publish(
            self._in_own_folders(), cleared=map(_format_partition_value, values)
        )

    def redeclare(
        self, schema: StructType, added: Collection[str], notes: CommitMetadata = None
    ) -> None:
        """Apply a metadata-only schema change. `added` columns read as null for existing rows."""
        current = self._existing()
        columns = current.columns_for(schema, added)
        current.columns.check_types(columns, ignoring=added)
        self._publish(replace(current, columns=columns), notes=notes)

    def unused_folders(self) -> list[str]:
        """List data directories that the table no longer references, for storage cleanup.

        Call this only when no job is writing, because staged data is also unreferenced.
        """
        current = self._current()
        unused = []
        for write_name in (
            name for name in self.folder.names() if name.startswith("write-")
        ):
            folder = self.folder / write_name
            if write_name in current.write_names():
                partitions = {
                    name: name.partition("=")[2]
                    for name in folder.names()
                    if "=" in name
                }
                unused += [
                    str(folder / name)
                    for name, partition in partitions.items()
                    if write_name not in current.writes.get(partition, [])
                ]
            elif not (current.adopted or "").startswith(str(folder)):
                unused.append(str(folder))
        return unused

    def remove_own_unused(self) -> list[str]:
        """Delete unreferenced directories written by this run and return the remaining ones."""
        folders = (
            StoragePath(self.spark, location) for location in self.unused_folders()
        )
        return [str(folder) for folder in folders if not folder.remove_if_own()]

    def _staged(self, rows: DataFrame | StagedRows) -> StagedRows:
        return rows if isinstance(rows, StagedRows) else self.stage(rows)

    def _in_own_folders(self) -> TableDefinition:
        current = self._current()
        if current.adopted:
            raise DriftloadError(
                f"{self.full_name} has no partitions until its rows are replaced"
            )
        return current

    def _existing(self) -> TableDefinition:
        current = self._current()
        if not current.number:
            raise DriftloadError(f"nothing has been published at {self.folder}")
        return current

    def _current(self) -> TableDefinition:
        """Return the latest committed table definition, syncing the catalog to it if needed."""
        latest_version = self._saved.latest_number()
        if latest_version > self._known.number:
            latest = self._load(latest_version)
            if not self._entry.shows(latest):
                self._entry.show(latest)
            self._known = latest
        return self._known

    def _load(self, number: int) -> TableDefinition:
        """Rebuild a version by replaying changes since the nearest checkpoint or cached version."""
        snapshot, changes = self._known, []
        for version in range(number, snapshot.number, -1):
            log_entry = self._saved.read(version)
            if "change" not in log_entry:
                snapshot = TableDefinition.from_json(log_entry)
                break
            changes.append(PartitionChange(**log_entry["change"]))
        return reduce(TableDefinition.after, reversed(changes), snapshot)

    def _publish(
        self,
        base: TableDefinition,
        staged: StagedRows | None = None,
        notes: CommitMetadata = None,
        cleared: Iterable[str] = (),
    ) -> None:
        """Commit a new version of `base`, dropping `cleared` partitions and adding staged rows."""
        previous = self._known
        change = PartitionChange(list(cleared), dict(notes or {}))
        columns = base.columns
        if staged:
            write_name = staged.folder.name
            col_names = list(staged.columns.types)
            change = replace(
                change,
                write=write_name,
                filled=staged.partitions,
                names_in_files=col_names,
            )
            columns = columns.widened(staged.columns)
        definition = replace(base, columns=columns, number=previous.number).after(
            change
        )
        is_incremental = base is previous and columns == previous.columns
        if is_incremental and len(definition.cleared) <= MAX_CONDITIONS:
            is_delta = definition.number % CHECKPOINT_INTERVAL
            log_entry = {"change": asdict(change)} if is_delta else asdict(definition)
            self._saved.save(log_entry, definition.number)
            self._entry.show(definition, change)
            self._known = definition
        else:
            self._declare_anew(definition)
        if staged:
            self._own_writes[staged.folder.name] = staged.folder

    def _declare_anew(self, definition: TableDefinition) -> None:
        """Create a new external table, keeping the previous one and its files for active reads."""
        previous_tables = self._known.external_tables
        name = f"{self._entry.name}__{uuid4().hex[:12]}"
        definition = replace(
            definition, external_tables=[name, *previous_tables[:1]], cleared=[]
        )
        self._saved.save(asdict(definition), definition.number)
        self._entry.show(definition)
        self._known = definition
        for expired_table in previous_tables[1:]:
            self._entry.forget(expired_table)
        active_writes = definition.write_names()
        for write_name in self._outdated - active_writes:
            self._own_writes.pop(write_name).remove()
        self._outdated = self._own_writes.keys() - active_writes


def _format_partition_value(value: PartitionValue) -> str:
    return NULL_PARTITION if value is None else str(value)
