"""Run a streaming query that writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans import layout
from holdfast.sources.warehouse import Warehouse


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    handler: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` with a label stable across retries.

    On restart, Spark replays the uncommitted batch, so ``handler`` must be idempotent; passing the
    label to warehouse writes ensures this. With a ``trigger_interval``, such as ``"20 minutes"``,
    the query runs until stopped. Otherwise it processes all available data and terminates.
    """
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{name}-{batch_id}")

    checkpoint_path = warehouse.folder.path(layout.stream_progress(name))
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).trigger(**trigger_options)
    return writer.foreachBatch(handle_batch).start()
