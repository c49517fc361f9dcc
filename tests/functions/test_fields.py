import csv
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from driftload.control import create_local_df
from driftload.functions import fields
from tests.functions.evaluate import evaluate

PARSABLE_VALUES = {
    LongType(): {
        "7": 7,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    },
    DoubleType(): {"7": 7.0, "7.": 7.0, " .5e1 ": 5.0, "-2.5E-1": -0.25},
    DateType(): {"2024-02-29": date(2024, 2, 29)},
    StringType(): {" ": " ", "null": "null"},
}
UNPARSABLE_VALUES = {
    LongType(): [" 7", "7 ", "7.0", "1,000", "1e3", "+", "7L", str(2**63)],
    DoubleType(): [" ", ".", "1,5", "1e", "1.2.3", "\t7", "1 2"],
    DateType(): ["2024", "2024-2-29", "2023-02-29", "0000-01-01", "2024-02-29 06:00"],
    StringType(): [],
}


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_split_fields_matches_python_csv_for_all_short_lines(spark):
    lines = generate_all_strings('",\\é', 6)[1:]
    expected = {line: next(csv.reader([line])) for line in lines}
    assert evaluate(spark, fields.split_fields, lines) == expected


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'a,""' * 100_000 + '",1'
    assert evaluate(spark, fields.split_fields, [line]) == {
        line: ['a,"' * 100_000, "1"]
    }


@pytest.mark.parametrize("names", ["a", "ab"])
def test_join_fields_produces_record_that_round_trips(spark, names):
    rows = list(product(generate_all_strings('", x', 2), repeat=len(names)))
    df = create_local_df(spark, rows, ", ".join(f"{name} string" for name in names))
    line = fields.join_fields([F.col(name) for name in names])
    actual = df.select(fields.split_fields(line), fields.is_record(line)).collect()
    assert [tuple(row) for row in actual] == [(list(row), True) for row in rows]


@pytest.mark.parametrize("kind", PARSABLE_VALUES, ids=str)
def test_parsing_is_strict_and_empty_fields_are_not_errors(spark, kind):
    expected = PARSABLE_VALUES[kind] | dict.fromkeys(
        [*UNPARSABLE_VALUES[kind], "", None]
    )
    assert (
        evaluate(spark, lambda text: fields.parse_text(text, kind), expected)
        == expected
    )
    error_flags = evaluate(
        spark, lambda text: fields.is_unparsable(text, kind), expected
    )
    assert error_flags == {text: text in UNPARSABLE_VALUES[kind] for text in expected}


def test_only_lines_of_spaces_and_control_characters_are_blank(spark):
    expected = {
        "": False,
        " \t\x00": False,
        " a": True,
        ",": True,
        "\xa0": True,
        " \x7f": True,
    }
    assert evaluate(spark, fields.is_record, expected) == expected


def test_header_names_lowercases_ascii_and_strips_spaces_and_bom(spark):
    expected = {
        f'{fields.BYTE_ORDER_MARK}"Views", LIKES ,, ': ["views", "likes", None, None],
        "É,\tx": ["É", "\tx"],
        "": [None],
        None: [],
    }
    assert evaluate(spark, fields.header_names, expected) == expected
