"""Parse the JSON payloads of trigger events.

A storage event lists objects under `Records`; other events, such as scheduled ones, list none.
Payloads are parsed as variants to preserve JSON types: a malformed record does not invalidate the
others, and a number is not coerced to a bucket name or object key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.aggregates import evaluate_once
from driftload.session import apply_default_settings

RECORDS_PATH = "$[0].Records"
# JSON objects may have duplicate keys, and the last value is used. Spark rejects them by default.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
# The bucket name and object key fields of a storage event record.
RECORD_SCHEMA = (
    "struct<s3: struct<bucket: struct<name: variant>, object: struct<key: variant>>>"
)


def with_event(deliveries: DataFrame) -> DataFrame:
    """Parse `payload` into an `event` variant column, which is null unless it is a JSON object.

    The parser ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array followed by its own hash, and is valid only if that hash parses as the second
    element. A payload cannot contain its own hash, so it cannot forge the end of the array.
    """
    apply_default_settings(deliveries.sparkSession, ALLOW_DUPLICATE_KEYS_CONF)
    payload = F.col("payload")
    payload_hash = F.xxhash64("payload")
    is_object = payload.startswith("{") | payload.rlike(r"\A[ \t\r\n]*+\{")
    wrapped = F.concat(
        F.lit("["), payload, F.lit(","), payload_hash.cast("string"), F.lit("]")
    )
    parsed = evaluate_once(F.when(is_object, F.try_parse_json(wrapped)))
    is_fully_parsed = F.try_variant_get("event", "$[1]", "bigint") == payload_hash
    return deliveries.withColumn("event", parsed).withColumn(
        "event", F.when(is_fully_parsed, F.col("event"))
    )


def event_records(event: Column) -> Column:
    """Return the `Records` array, or null if it is missing or not an array."""
    return F.try_variant_get(event, RECORDS_PATH, f"array<{RECORD_SCHEMA}>")


def first_event_record(event: Column) -> Column:
    return F.try_variant_get(event, f"{RECORDS_PATH}[0]", RECORD_SCHEMA)


def is_event_without_records(event: Column) -> Column:
    """Return whether the event is non-null and `Records` is missing or empty. Never null."""
    records_missing = F.try_variant_get(event, RECORDS_PATH, "variant").isNull()
    record_count = F.array_size(
        F.try_variant_get(event, RECORDS_PATH, "array<variant>")
    )
    return event.isNotNull() & F.coalesce(record_count == 0, records_missing)


def record_bucket(record: Column) -> Column:
    return _string_or_null(record["s3"]["bucket"]["name"])


def record_object_key(record: Column) -> Column:
    return _string_or_null(record["s3"]["object"]["key"])


def _string_or_null(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))
