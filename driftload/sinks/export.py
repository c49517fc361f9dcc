"""Export query results as CSV in a format that supports round-trip reads."""

import re

from pyspark.sql import DataFrame, SparkSession

from driftload.errors import DriftloadError
from driftload.filesystem import VersionedDocument, StoragePath, move_all

# RFC 4180 quoting. Spark's defaults would trim text and escape quotes with backslashes.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default, the reader treats U+0000 next to a quote as an escape character and drops it.
READ_OPTIONS = CSV_DIALECT | {"multiLine": True, "charToEscapeQuoteEscaping": '"'}
# Multiline CSV files are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 1_000_000
FILE_PREFIX = "export"
FILE_NAME_PATTERN = re.compile(FILE_PREFIX + r"-[0-9a-f]{32}-[0-9]+\.csv")


def export_result(df: DataFrame, location: str) -> str:
    """Write `df` as CSV files with headers directly in `location`, where any tool can read them.

    The new export replaces the previous one once it is complete. Old files are deleted if this run
    wrote them. Otherwise they are moved to the `_replaced` folder, which readers skip.
    """
    output_dir = StoragePath(df.sparkSession, location)
    staging_dir = output_dir.new_folder(f"_{FILE_PREFIX}")
    export_name = staging_dir.name.removeprefix("_")
    writer = df.write.options(
        **CSV_DIALECT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    )
    try:
        writer.csv(str(staging_dir))
        part_files = enumerate(
            part for part in staging_dir.names() if part.endswith(".csv")
        )
        move_all(
            (staging_dir / part, output_dir / f"{export_name}-{index:06d}.csv")
            for index, part in part_files
        )
    finally:
        staging_dir.remove()
    _exports(output_dir).save({"name": export_name, "columns": df.schema.toDDL()})
    old_files = (
        file
        for file in output_dir.names()
        if FILE_NAME_PATTERN.fullmatch(file) and export_name not in file
    )
    unowned_files = [
        file for file in old_files if not (output_dir / file).remove_if_own()
    ]
    move_all(
        (output_dir / file, output_dir / "_replaced" / file) for file in unowned_files
    )
    return str(output_dir)


def export_query(spark: SparkSession, query: str, location: str) -> str:
    """Run a SQL query against the catalog and write the result with `export_result`."""
    return export_result(spark.sql(query), location)


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest export in `location` with its saved schema. Empty strings become null."""
    export_dir = StoragePath(spark, location)
    metadata = _exports(export_dir).latest()
    if metadata is None:
        raise DriftloadError(f"nothing has been exported to {location}")
    reader = spark.read.schema(metadata["columns"]).options(**READ_OPTIONS)
    return reader.csv(str(export_dir), pathGlobFilter=f"{metadata['name']}-*")


def _exports(export_dir: StoragePath) -> VersionedDocument:
    return VersionedDocument(export_dir / "_exports")
