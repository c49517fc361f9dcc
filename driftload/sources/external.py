"""Expose existing Parquet data as an external catalog table without copying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftload.catalog import quoted_name, quote_sql_string
from driftload.errors import DriftloadError, SchemaMismatchError
from driftload.filesystem import StoragePath


def register_external_table(
    spark: SparkSession, database: str, name: str, location: str, schema: StructType
) -> DataFrame:
    """Register the Parquet data at `location` as an unpartitioned external table and return it.

    Registration is idempotent, and dropping the table does not delete its files.
    """
    table_name = quoted_name(database, name)
    data_path = StoragePath(spark, location)
    if not data_path.exists():
        raise DriftloadError(f"there is no data at {location}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet"
        f" LOCATION {quote_sql_string(data_path)}"
    )
    df = spark.table(table_name)
    if df.schema.simpleString() != schema.simpleString():
        raise SchemaMismatchError(
            f"{table_name} is already registered with other columns"
        )
    return df
