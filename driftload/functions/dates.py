"""Helpers for batch dates (`ver_date`, yyyymmdd), dates in file names, and load timestamps."""

import re
from contextlib import suppress
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.errors import MalformedBatchDateError, MissingBatchDateError

# Patterns end in \z because $ would also match before a trailing newline.
VER_DATE_PATTERN = r"\A[0-9]{8}\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_SUFFIX_PATTERN = r"\A[0-9]{8}\.csv\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd date, returning null if it is invalid."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_ver_date(text: Column) -> Column:
    """Parse a strict yyyymmdd date (years 0001 to 9999), returning null if it is invalid."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(
        text.rlike(VER_DATE_PATTERN) & ~text.startswith("0000"),
        iso_text.try_cast("date"),
    )


def ver_date_error(text: Column) -> Column:
    """Classify a `parse_ver_date` failure as 'missing', 'malformed' or 'impossible'."""
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(VER_DATE_PATTERN), "malformed")
        .when(parse_ver_date(text).isNull(), "impossible")
    )


def format_ver_date(moment: Column) -> Column:
    """Format a date or timestamp as yyyymmdd, regardless of the session time zone."""
    return F.replace(moment.cast("date").cast("string"), F.lit("-"))


def name_digits(key: Column) -> Column:
    """Extract the eight digits before a lowercase `.csv` suffix, or null if there is no match."""
    suffix = key.substr(-12, 12)
    return F.when(suffix.rlike(DATE_SUFFIX_PATTERN), suffix.substr(1, 8))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    epoch_days = F.sequence(F.unix_date(start_date), F.unix_date(end_date))
    return F.explode(F.transform(epoch_days, F.date_from_unix_date))


def parse_batch_date(ver_date: str | None) -> date:
    """Parse and validate a job's yyyymmdd batch date argument."""
    if not ver_date:
        raise MissingBatchDateError("a batch date is required")
    if re.fullmatch("[0-9]{8}", ver_date):
        with suppress(ValueError):
            return date.fromisoformat(ver_date)
    raise MalformedBatchDateError(f"{ver_date!r} is not a real day written as yyyymmdd")


def to_ver_date(day: date) -> str:
    return day.isoformat().replace("-", "")


def utc(moment: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive input is assumed to be UTC."""
    moment = moment or datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def utc_literal(moment: datetime) -> Column:
    """Build a UTC timestamp_ntz literal, comparable with stored times in any session time zone."""
    return F.lit(utc(moment).isoformat()).cast("timestamp_ntz")
