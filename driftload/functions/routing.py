"""Map buckets to environments."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST = "test"
PRODUCTION = "production"


class Buckets(NamedTuple):
    raw: str
    processed: str


# The input and output buckets of each environment.
ENVIRONMENT_BUCKETS = {
    PRODUCTION: Buckets("ads-raw", "ads-processed"),
    TEST: Buckets("ads-test-raw", "ads-test-processed"),
}


def bucket_environment(bucket_name: Column) -> Column:
    """Return 'test' if the name contains it in any case (even in `latest`), else 'production'."""
    return F.when(bucket_name.rlike(f"(?i){TEST}"), TEST).otherwise(PRODUCTION)


def infer_environment(location: str) -> str:
    """Apply the `bucket_environment` rule to a job argument, using only its last path segment."""
    return (
        TEST if TEST in location.rstrip("/").rsplit("/", 1)[-1].lower() else PRODUCTION
    )
