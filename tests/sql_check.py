"""Compare a Spark query result with its reference SQL, run in DuckDB on the same datasets."""

from math import isclose, isnan
from pathlib import Path

import duckdb

from driftload.sources.datasets import DATASET_COLUMNS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql, data_dir):
    """Run the SQL in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for dataset in Path(data_dir).glob("*.parquet"):
            if dataset.stem in DATASET_COLUMNS:
                connection.read_parquet(str(dataset)).create_view(dataset.stem)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} are not {expected_dtypes}"
    actual_rows = df.collect()
    for actual, expected in zip(
        sorted(actual_rows, key=_row_sort_key),
        sorted(expected_rows, key=_row_sort_key),
        strict=False,
    ):
        assert all(
            map(_values_match, actual, expected)
        ), f"{tuple(actual)} is not {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row):
    """Sort by non-float values first so that rounding errors do not change how rows are paired."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (isnan(v), 0 if isnan(v) else v) for v in row if isinstance(v, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            isnan(got) and isnan(wanted)
        )
    return got == wanted
