"""Write a stream to a published table, applying each micro-batch exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftload.scratch import scratch_scope
from driftload.session import session_settings
from driftload.sinks.table import CommitMetadata, PublishedTable

BatchHandler = Callable[[DataFrame, CommitMetadata], None]


def stream_into(
    stream_df: DataFrame,
    table: PublishedTable,
    batch_handler: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and the metadata its final commit must include.

    The metadata holds the batch ID, so data and progress are committed atomically and a batch
    that Spark replays after a crash is not applied twice. The checkpoint is stored in the table
    directory because neither is usable without the other.

    Without `interval`, this blocks until all available input has been processed. With a trigger
    interval such as '1 minute', it returns immediately and the query keeps running. `settings`
    are SQL settings that apply only to this query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("stream_batch", -1):
            with scratch_scope():
                batch_handler(batch_df, {"stream_batch": batch_id})
        elif output_mode != "append":
            # A stateful aggregation commits its state only when its output is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", str(table.folder / "_stream"))
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, settings or {}):
        query = writer.start()
    if not interval:
        query.awaitTermination()
    return query
