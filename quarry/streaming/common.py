"""Running a file-triggered streaming job to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_available(stream_writer) -> None:
    """Start a stream writer with an available-now trigger and wait for it.

    Every file present when the job starts is processed (in as many
    micro-batches as the source allows), then the job stops.  Its checkpoint
    records what was consumed, so the next run picks up only new files.
    """
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def overwrite_with(path: str, transform=None):
    """``foreachBatch`` sink that replaces the table at ``path`` with each batch.

    Meant for complete-mode aggregates: each batch holds the whole result,
    and replaying a batch after a failure writes the same table again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(path)
    return sink
