"""Starting a streaming query and running it over all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append",
                  name: str | None = None) -> None:
    """Process everything available now through ``sink(batch_df, batch_id)`` and stop."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
