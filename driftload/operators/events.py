"""Parse trigger events into object notifications and load requests.

A redelivered event is an exact duplicate row. Payloads are parsed before deduplication so that
only a few narrow columns are shuffled.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import evaluate_once, all_not_null, row_count
from driftload.functions.dates import format_ver_date, name_digits, parse_ver_date
from driftload.functions.payloads import (
    record_bucket,
    record_object_key,
    event_records,
    first_event_record,
    is_event_without_records,
    with_event,
)
from driftload.functions.routing import (
    ENVIRONMENT_BUCKETS,
    PRODUCTION,
    TEST,
    bucket_environment,
)

# Status codes for an event that starts a load and for one that cannot.
STATUS_STARTED = 200
FAILED = 500
# Time of day (UTC) of the scheduled run.
DAILY_RUN_TIME = timedelta(hours=6)


def parse_object_notifications(events: DataFrame) -> DataFrame:
    """Return one row per delivered event record with a bucket and a key. Supports streaming."""
    exploded_records = F.posexplode(event_records(F.col("event")))
    record_no = (F.col("place") + 1).alias("record_no")
    return (
        with_event(events)
        .select("event_id", "sent_at", exploded_records.alias("place", "element"))
        .select(
            "event_id", "sent_at", record_no, _extract_bucket_and_key(F.col("element"))
        )
        .where(all_not_null("bucket_name", "object_key"))
    )


def build_load_arguments(events: DataFrame) -> DataFrame:
    """Return the load arguments for each delivery, or status 500 if it cannot start a load.

    Only an event's first record is used: its bucket determines the environment and its key the
    date. If the event has no records or the key has no date, the event's send date is used.
    """
    return _select_load_arguments(_parse_load_requests(events))


def dispatch_events(events: DataFrame) -> DataFrame:
    """Return the output of `build_load_arguments` with redelivered events deduplicated."""
    return _select_load_arguments(
        _parse_load_requests(events).drop("sent_at").distinct()
    )


def requested_runs(events: DataFrame) -> DataFrame:
    """Count the distinct events that request a load for each environment and batch date."""
    started_df = dispatch_events(events).where(F.col("status_code") == STATUS_STARTED)
    return started_df.groupBy("environment", "ver_date").agg(
        row_count().alias("event_count")
    )


def resolve_object_dates(events: DataFrame) -> DataFrame:
    """Derive each object's date from its file name, falling back to the event's send date."""
    file_name = F.substring_index("object_key", "/", -1)
    date_digits = name_digits(F.col("object_key"))
    dated_df = parse_object_notifications(events).select(
        "event_id",
        "record_no",
        file_name.alias("file_name"),
        _resolve_ver_date().alias("ver_date"),
        F.when(date_digits.isNull(), "today").otherwise("name").alias("dated_by"),
    )
    return dated_df.distinct().withColumn(
        "partition_date", parse_ver_date(F.col("ver_date"))
    )


def find_late_arrivals(
    events: DataFrame, run_time: timedelta = DAILY_RUN_TIME
) -> DataFrame:
    """Count, per bucket and business date, the objects first reported after that date's run."""
    is_resent = F.min("event_id") < F.max("event_id")
    objects = (
        parse_object_notifications(events)
        .groupBy("bucket_name", "object_key")
        .agg(F.min("sent_at").alias("arrival"), is_resent.alias("resent"))
        .withColumn("digits", name_digits(F.col("object_key")))
        .withColumn("partition_date", parse_ver_date(F.col("digits")))
    )
    deadline = F.col("partition_date").cast("timestamp_ntz") + F.lit(run_time)
    daily_stats = objects.groupBy("bucket_name", "partition_date").agg(
        F.count("partition_date").alias("object_count"),
        F.count_if(F.col("arrival") > deadline).alias("late_count"),
        F.count_if("resent").alias("resent_count"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )
    return daily_stats.where(F.col("object_count") > 0)


def find_missed_triggers(events: DataFrame) -> DataFrame:
    """Find dates that appeared after an event's first record and have not been requested since.

    The trigger processes only the first record, so these dates stay missing or stale until they
    are loaded manually. `last_requested_at` is null if no event ever started a load for the date.
    """
    ignored_records = (
        parse_object_notifications(events)
        .where(F.col("record_no") > 1)
        .select(
            bucket_environment(F.col("bucket_name")).alias("environment"),
            _resolve_ver_date().alias("ver_date"),
            F.col("sent_at").alias("announced_at"),
        )
    )
    load_requests = _parse_load_requests(events).select(
        "environment", "ver_date", F.col("sent_at").alias("requested_at")
    )
    last_announced_at = F.max("announced_at")
    last_requested_at = F.max("requested_at")
    is_pending = F.coalesce(
        last_requested_at < last_announced_at, last_announced_at.isNotNull()
    )
    return (
        ignored_records.unionByName(load_requests, allowMissingColumns=True)
        .groupBy("environment", "ver_date")
        .agg(
            last_announced_at.alias("last_announced_at"),
            last_requested_at.alias("last_requested_at"),
            is_pending.alias("is_pending"),
        )
        .where("is_pending")
        .drop("is_pending")
    )


def _parse_load_requests(events: DataFrame) -> DataFrame:
    """Return each delivery's requested `environment` and `ver_date`, or nulls if unroutable."""
    parsed_df = (
        with_event(events)
        .withColumn("element", first_event_record(F.col("event")))
        .select(
            "event_id", "sent_at", "event", _extract_bucket_and_key(F.col("element"))
        )
    )
    is_notification = all_not_null("bucket_name", "object_key")
    environment = F.coalesce(
        F.when(is_notification, bucket_environment(F.col("bucket_name"))),
        F.when(is_event_without_records(F.col("event")), PRODUCTION),
    )
    routed_df = parsed_df.withColumn("environment", evaluate_once(environment))
    ver_date = F.when(all_not_null("environment"), _resolve_ver_date()).alias(
        "ver_date"
    )
    return routed_df.select("event_id", "sent_at", "environment", ver_date)


def _select_load_arguments(requests: DataFrame) -> DataFrame:
    test_buckets = ENVIRONMENT_BUCKETS[TEST]
    prod_buckets = ENVIRONMENT_BUCKETS[PRODUCTION]
    return requests.select(
        "event_id",
        F.when(all_not_null("environment"), STATUS_STARTED)
        .otherwise(FAILED)
        .alias("status_code"),
        "environment",
        "ver_date",
        _by_environment(test_buckets.raw, prod_buckets.raw).alias("input_bucket"),
        _by_environment(test_buckets.processed, prod_buckets.processed).alias(
            "output_bucket"
        ),
    )


def _resolve_ver_date() -> Column:
    """Return the date digits in the key's file name, falling back to the event's send date."""
    return F.coalesce(
        name_digits(F.col("object_key")), format_ver_date(F.col("sent_at"))
    )


def _extract_bucket_and_key(record: Column) -> Column:
    """Extract `bucket_name` and `object_key` via a generator so filters do not recompute them."""
    fields = [
        record_bucket(record).alias("bucket_name"),
        record_object_key(record).alias("object_key"),
    ]
    return F.inline(F.array(F.struct(*fields)))


def _by_environment(test_value: str, prod_value: str) -> Column:
    environment = F.col("environment")
    return F.when(environment == TEST, test_value).when(
        environment == PRODUCTION, prod_value
    )
