"""Exception types for failures that callers may want to handle separately."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Spark and storage failures, as opposed to input validation errors.
SYSTEM_FAILURES = (PySparkException, Py4JJavaError, OSError)


class DriftloadError(Exception):
    """A job rejected its input or its own output. The published tables are unchanged."""


class BatchDateError(DriftloadError, ValueError):
    """The batch date of a load is missing or invalid."""


class MissingBatchDateError(BatchDateError):
    """No batch date was provided."""


class MalformedBatchDateError(BatchDateError):
    """The batch date is not a valid yyyymmdd date."""


class DailyFileNotFoundError(DriftloadError):
    """The daily file was not found under its primary or fallback name."""


class EmptyLoadError(DriftloadError):
    """A file with no records would have overwritten published rows."""


class ChangesetError(DriftloadError, ValueError):
    """A changeset step is invalid, so the whole changeset is rejected."""

    def __init__(self, step_index: int, reason: str):
        super().__init__(f"step {step_index + 1}: {reason}")
        self.step_index = step_index
        self.reason = reason


class SchemaMismatchError(DriftloadError):
    """A DataFrame or stored table does not match the declared schema."""


class VerificationError(DriftloadError):
    """Output verification failed, so nothing was published."""


class ConcurrentWriteError(DriftloadError):
    """Another writer created the target path first."""
