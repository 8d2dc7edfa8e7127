"""Run a streaming query that writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sinks.warehouse import Warehouse


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Warehouse, DataFrame], object],
    every: str | None = None,
) -> None:
    """Write each micro-batch, resuming from the warehouse's checkpoint for `name`.

    Stops after processing the available data, unless `every` sets a trigger interval such as
    "1 minute". Spark replays an interrupted batch on restart, so `write_batch` must be idempotent.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        write_batch(Warehouse(batch.sparkSession, warehouse.root.path), batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (warehouse.root / "_checkpoints" / name).path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
