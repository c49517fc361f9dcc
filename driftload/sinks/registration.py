"""Register a published table in the Spark catalog as a view over an external table.

The external table registers each data folder as a partition tagged with its publish number. The
view exposes the declared column names and order, which a partitioned Parquet table cannot do, and
sets the highest visible publish number. Each publish therefore registers only its own folders,
and a single statement makes them all visible atomically.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from driftload.catalog import quoted_name, quote_sql_string
from driftload.errors import DriftloadError, SchemaMismatchError

# Spark's folder name for a null partition value. An unpartitioned table has only this partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A second, hidden partition column that lets appends add multiple folders for the same date.
PUBLISH_NUMBER_COLUMN = "_publish"


@dataclass(frozen=True)
class ColumnMapping:
    """Ordered logical column names with their SQL types and physical names.

    Parquet resolves columns by name, so reusing a deleted column's name would expose its old
    values. Such a column gets a different physical name, recorded in `renamed`.
    """

    types: dict[str, str] = field(default_factory=dict)
    renamed: dict[str, str] = field(default_factory=dict)

    def stored_names(self) -> list[str]:
        return [self.renamed.get(name, name) for name in self.types]

    def stored_ddl(self) -> str:
        pairs = zip(self.stored_names(), self.types.values(), strict=True)
        return ", ".join(f"{quoted_name(name)} {sql_type}" for name, sql_type in pairs)

    def select_list(self) -> str:
        pairs = zip(self.stored_names(), self.types, strict=True)
        return ", ".join(
            f"{quoted_name(physical_name)} AS {quoted_name(name)}"
            for physical_name, name in pairs
        )

    def for_schema(self, schema: StructType) -> ColumnMapping:
        types = {column.name: column.dataType.simpleString() for column in schema}
        return ColumnMapping(
            types,
            {
                name: physical_name
                for name, physical_name in self.renamed.items()
                if name in types
            },
        )

    def widened(self, incoming: ColumnMapping) -> ColumnMapping:
        """Return a merged mapping, inserting each new column after its predecessor in `incoming`.

        Columns prefixed with an underscore are internal to a job and are never added.
        """
        self.check_types(incoming)
        names, position = list(self.types), 0
        for name in incoming.types:
            if name not in names and not name.startswith("_"):
                names.insert(position, name)
            if name in names:
                position = names.index(name) + 1
        types = incoming.types | self.types
        renamed = incoming.renamed | self.renamed
        return ColumnMapping(
            {name: types[name] for name in names},
            {name: renamed[name] for name in names if name in renamed},
        )

    def check_types(
        self, incoming: ColumnMapping, ignoring: Collection[str] = ()
    ) -> None:
        for name, sql_type in incoming.types.items():
            if name not in ignoring and self.types.get(name, sql_type) != sql_type:
                raise SchemaMismatchError(
                    f"{name} is declared {self.types[name]}, not {sql_type}"
                )


@dataclass(frozen=True)
class PartitionChange:
    """The partitions that a single publish clears, and those it then populates from a folder."""

    cleared: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    write: str | None = None
    filled: list[str] = field(default_factory=list)
    names_in_files: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class TableDefinition:
    """The metadata needed to register a table in a catalog.

    Data lives in `writes`, which maps each partition to its folders and their publish numbers, or
    at the `adopted` location. `external_tables` names the current and previous external tables.
    `cleared` lists the partitions each publish has cleared since the current one was created.
    """

    partition_by: str | None
    columns: ColumnMapping = field(default_factory=ColumnMapping)
    writes: dict[str, dict[str, int]] = field(default_factory=dict)
    adopted: str | None = None
    names_in_files: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    external_tables: list[str] = field(default_factory=list)
    cleared: list[tuple[int, list[str]]] = field(default_factory=list)
    number: int = 0

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> TableDefinition:
        return cls(**data | {"columns": ColumnMapping(**data["columns"])})

    def after(self, change: PartitionChange) -> TableDefinition:
        publish_number = self.number + 1
        writes = dict(self.writes)
        cleared = [
            partition for partition in change.cleared if writes.pop(partition, None)
        ]
        for partition in change.filled:
            writes[partition] = writes.get(partition, {}) | {
                change.write: publish_number
            }
        return replace(
            self,
            writes=writes,
            names_in_files=sorted({*self.names_in_files, *change.names_in_files}),
            notes=self.notes | change.notes,
            cleared=(
                [*self.cleared, (publish_number, cleared)] if cleared else self.cleared
            ),
            number=publish_number,
        )

    def columns_for(
        self, schema: StructType, added: Collection[str] = ()
    ) -> ColumnMapping:
        """Return the column mapping for `schema`. New columns never reuse old physical names."""
        columns = self.columns.for_schema(schema)
        reused_names = {*added, *(columns.types.keys() - self.columns.types)} & {
            *self.names_in_files
        }
        physical_names = {name: f"_{self.number}_{name}" for name in reused_names}
        return ColumnMapping(columns.types, columns.renamed | physical_names)

    def write_names(self) -> set[str]:
        return {write_name for writes in self.writes.values() for write_name in writes}

    def visible(self) -> str:
        """Return the partition predicate that selects the folders visible to readers."""
        if self.adopted:
            return "true"
        exclusions = (
            f" AND NOT ({PUBLISH_NUMBER_COLUMN} < {publish_number} AND {self._is_among(partitions)})"
            for publish_number, partitions in self.cleared
        )
        return f"({PUBLISH_NUMBER_COLUMN} <= {self.number}{''.join(exclusions)})"

    def _is_among(self, partitions: list[str]) -> str:
        if not self.partition_by:
            return "true"
        partition_column = quoted_name(self.partition_by)
        sql_type = self.columns.types[self.partition_by]
        non_null_values = [value for value in partitions if value != NULL_PARTITION]
        values_sql = ", ".join(
            f"CAST({quote_sql_string(value)} AS {sql_type})"
            for value in non_null_values
        )
        in_predicate = (
            f"{partition_column} IN ({values_sql})" if non_null_values else "false"
        )
        return f"IF({partition_column} IS NULL, {NULL_PARTITION in partitions}, {in_predicate})"


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry that readers use to query the table stored in `folder`."""

    spark: SparkSession
    database: str
    name: str
    folder: str

    @property
    def view(self) -> str:
        return quoted_name(self.database, self.name)

    def external_table(self, definition: TableDefinition) -> str:
        return quoted_name(self.database, definition.external_tables[0])

    def shows(self, definition: TableDefinition) -> bool:
        if self._kind() != "VIEW":
            return False
        view_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.view}").first()[0]
        return self._query(definition) in view_ddl

    def show(
        self, definition: TableDefinition, change: PartitionChange | None = None
    ) -> None:
        """Register the partitions first, then create or update the view to expose them.

        With `change`, the catalog must reflect the prior definition; only new partitions are added.
        """
        external_table = self.external_table(definition)
        if change:
            folders = [
                (partition, change.write, definition.number)
                for partition in change.filled
            ]
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {external_table} {self._layout(definition)}"
            )
            writes = definition.writes
            folders = [
                (partition, *write)
                for partition in writes
                for write in writes[partition].items()
            ]
        if folders:
            clauses = (
                self._partition_clause(definition.partition_by, *folder)
                for folder in folders
            )
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        table_type = "VIEW" if change else self._kind()
        if table_type == "MANAGED":
            raise DriftloadError(
                f"{self.view} is a managed table; dropping it would delete data"
            )
        if table_type == "EXTERNAL":
            self.forget(self.name)
        command = "ALTER" if table_type == "VIEW" else "CREATE"
        self.spark.sql(f"{command} VIEW {self.view} AS {self._query(definition)}")

    def forget(self, table_name: str) -> None:
        """Drop an external table from the catalog without deleting its data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {quoted_name(self.database, table_name)}")

    def _kind(self) -> str | None:
        catalog = self.spark.catalog
        return (
            catalog.getTable(self.view).tableType
            if catalog.tableExists(self.view)
            else None
        )

    def _query(self, definition: TableDefinition) -> str:
        columns = definition.columns.select_list()
        external_table = self.external_table(definition)
        return f"SELECT {columns} FROM {external_table} WHERE {definition.visible()}"

    def _layout(self, definition: TableDefinition) -> str:
        columns_ddl = definition.columns.stored_ddl()
        if definition.adopted:
            return f"({columns_ddl}) USING parquet LOCATION {quote_sql_string(definition.adopted)}"
        partition_columns = ", ".join(
            map(
                quoted_name,
                filter(None, [definition.partition_by, PUBLISH_NUMBER_COLUMN]),
            )
        )
        return (
            f"({columns_ddl}, {PUBLISH_NUMBER_COLUMN} bigint) USING parquet"
            f" PARTITIONED BY ({partition_columns}) LOCATION {quote_sql_string(self.folder)}"
        )

    def _partition_clause(
        self,
        partition_column: str | None,
        value: str,
        write_name: str,
        publish_number: int,
    ) -> str:
        spec = f"{PUBLISH_NUMBER_COLUMN} = {publish_number}"
        location = f"{self.folder}/{write_name}"
        if partition_column:
            spec = (
                f"{quoted_name(partition_column)} = {quote_sql_string(value)}, {spec}"
            )
            location = f"{location}/{partition_column}={value}"
        return f"PARTITION ({spec}) LOCATION {quote_sql_string(location)}"
