from datetime import date, datetime, timedelta, timezone

import pytest

from driftload.errors import MalformedBatchDateError, MissingBatchDateError
from driftload.functions import dates
from driftload.session import session_settings
from tests.functions.evaluate import evaluate

VALID_DATES = {
    "20240229": date(2024, 2, 29),
    "00010101": date.min,
    "15821010": date(1582, 10, 10),
    "99991231": date.max,
}
INVALID_DATES = {
    None: "missing",
    "": "missing",
    "2024115": "malformed",
    "202401150": "malformed",
    " 20240115": "malformed",
    "20240115\n": "malformed",
    "2024W031": "malformed",
    "２０２４０１１５": "malformed",
    "20230229": "impossible",
    "20241301": "impossible",
    "00000101": "impossible",
}


def test_parse_ver_date_accepts_only_valid_dates(spark):
    assert evaluate(
        spark, dates.parse_ver_date, VALID_DATES | INVALID_DATES
    ) == VALID_DATES | dict.fromkeys(INVALID_DATES)


def test_ver_date_error_reports_reason_for_each_invalid_date(spark):
    assert (
        evaluate(spark, dates.ver_date_error, VALID_DATES | INVALID_DATES)
        == dict.fromkeys(VALID_DATES) | INVALID_DATES
    )


def test_batch_date_parsing_matches_column_parsing():
    assert {text: dates.parse_batch_date(text) for text in VALID_DATES} == VALID_DATES
    assert [dates.to_ver_date(day) for day in VALID_DATES.values()] == list(VALID_DATES)


@pytest.mark.parametrize("text, reason", INVALID_DATES.items())
def test_missing_and_malformed_batch_dates_raise_distinct_errors(text, reason):
    with pytest.raises(
        MissingBatchDateError if reason == "missing" else MalformedBatchDateError
    ):
        dates.parse_batch_date(text)


def test_ver_date_round_trips_regardless_of_session_time_zone(spark):
    def round_trip(text):
        return dates.format_ver_date(dates.parse_ver_date(text))

    # Samoa skipped 30 December 2011.
    texts = [*VALID_DATES, "20111230"]
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert evaluate(spark, round_trip, texts) == {text: text for text in texts}


def test_name_digits_extracts_digits_directly_before_csv_extension(spark):
    expected = {
        "20240115.csv": "20240115",
        "é/a_120241399.csv": "20241399",
        "0240115.csv": None,
        "20240115/a.csv": None,
        "a_20240115.CSV": None,
        "a_20240115.csv.gz": None,
        "a_20240115.csv\n": None,
        "a_20240115xcsv": None,
        "": None,
    }
    assert evaluate(spark, dates.name_digits, expected) == expected


def test_timezone_aware_datetime_is_converted_to_utc():
    tokyo = timezone(timedelta(hours=9))
    assert dates.utc(datetime(2024, 1, 1, 3, tzinfo=tokyo)) == datetime(
        2023, 12, 31, 18
    )
