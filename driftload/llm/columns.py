"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.catalog import quoted_name


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a lambda."""
    return F.transform(F.array(value), func)[0]


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct so their names cannot collide with temporary columns."""
    return F.struct(*map(quoted_name, df.columns))


def row_digest(row: Column) -> Column:
    """Return a content hash that distinguishes unequal rows, even with null or duplicate ids."""
    return F.unhex(F.sha2(F.to_json(row), 256))


def with_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_name = field_names[0]
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns({name: F.col(temp_name)[name] for name in field_names})
