"""An output location with its database, tables and declared source schema."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftload.catalog import quoted_name, quote_sql_string
from driftload.filesystem import VersionedDocument, StoragePath
from driftload.functions.routing import PRODUCTION, TEST, infer_environment
from driftload.schema import FEED_SCHEMA, build_schema, type_name, add_metadata_columns
from driftload.sinks.table import PublishedTable

DATABASE = "ads"
FEED_TABLE = "video_advertisement"


@dataclass(frozen=True)
class Warehouse:
    """An output location with one database per environment. The test database ends in `_test`."""

    spark: SparkSession
    location: str
    base_database: str = DATABASE
    environment: str = PRODUCTION

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        base_database: str = DATABASE,
        environment: str | None = None,
    ) -> Warehouse:
        """Return the warehouse at `location`, inferring the environment from it if not given."""
        return cls(
            spark, location, base_database, environment or infer_environment(location)
        )

    @property
    def database(self) -> str:
        return (
            f"{self.base_database}_test"
            if self.environment == TEST
            else self.base_database
        )

    @property
    def folder(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{self.database}")

    def for_environment(self, environment: str) -> Warehouse:
        return replace(self, environment=environment)

    def create_database(self) -> None:
        if not self.spark.catalog.databaseExists(quoted_name(self.database)):
            name = quoted_name(self.database)
            location = quote_sql_string(self.folder)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")

    def table(
        self, name: str = FEED_TABLE, partition_by: str | None = "partition_date"
    ) -> PublishedTable:
        """Return a handle to a table that may not exist yet. Existing partitioning is preserved."""
        self.create_database()
        return PublishedTable(
            self.spark, self.database, name, self.folder / name, partition_by
        )

    def feed_table(self) -> PublishedTable:
        """Return the feed table, creating an empty one with the declared schema if needed."""
        table = self.table()
        table.create_if_absent(add_metadata_columns(self.declared_schema()))
        return table

    def published_tables(self) -> list[PublishedTable]:
        """Return all tables at this location, registering each in the session catalog."""
        tables = (self.table(name) for name in self.folder.names() if name[0].isalpha())
        return [table for table in tables if table.exists()]

    def sql(self, query: str) -> DataFrame:
        """Run SQL in this warehouse's database, so the same query works in test and production."""
        self.create_database()
        self.published_tables()
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def declared_schema(self) -> StructType:
        """Return the source schema for loads into this warehouse, defaulting to `FEED_SCHEMA`."""
        column_types = self._declarations().latest()
        return FEED_SCHEMA if column_types is None else build_schema(**column_types)

    def declare_schema(self, schema: StructType) -> None:
        self._declarations().save(
            {field.name: type_name(field.dataType) for field in schema}
        )

    def _declarations(self) -> VersionedDocument:
        return VersionedDocument(self.folder / "_declared_schema")
