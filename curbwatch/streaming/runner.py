"""Starting, finishing and laying out streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbwatch.session import new_work_dir


@dataclass(frozen=True)
class StreamLocations:
    """Where a streaming job keeps its checkpoint and writes its tables."""

    output_root: str
    checkpoint: str

    def table(self, name: str) -> str:
        return f"{self.output_root.rstrip('/')}/{name}"

    @staticmethod
    def fresh(spark, purpose: str) -> "StreamLocations":
        root = new_work_dir(spark, purpose)
        return StreamLocations(output_root=f"{root}/out", checkpoint=f"{root}/checkpoint")


def start_foreach_batch(stream: DataFrame, handler, locations: StreamLocations, name: str,
                        output_mode: str = "append", available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handler(batch_df, batch_id)`` as its sink."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", f"{locations.checkpoint.rstrip('/')}/{name}")
              .foreachBatch(handler))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to consume everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")

