"""A ``foreachBatch`` sink for writing micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motelake.store import Mark


def start_sink(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Mark], object],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, triggering every ``interval`` or, if unset, with ``availableNow``.

    Spark reruns a micro-batch whose completion it did not record. The mark holds the query ID and batch ID, so a
    table that is given the mark commits the batch exactly once. The query ID is stored in the checkpoint, so a
    stream started from a fresh checkpoint is not mistaken for a retry.
    """

    def write_with_mark(batch: DataFrame, batch_id: int) -> None:
        query_id = stream.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch, Mark(f"stream-{query_id or checkpoint_dir}", batch_id))

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_with_mark)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_dir)
