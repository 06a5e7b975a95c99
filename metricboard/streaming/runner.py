"""Run a streaming query until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from metricboard.session import with_known_size
from metricboard.sources.warehouse import Warehouse


def run_available_now(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    *,
    mode: str = "append",
    stateful: bool = False,
) -> None:
    """Process all available input, resuming from the checkpoint for ``name``.

    ``process_batch`` receives each micro-batch and its id. The last batch may be replayed after a failure.
    If ``stateful``, each batch is materialized first so that repeated or partial reads do not affect the state.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(
            with_known_size(batch, warehouse.spark) if stateful else batch, batch_id
        )

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle_batch)
    query = (
        writer.option("checkpointLocation", warehouse.path(f"{name}_position"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
