"""Sinks and run helpers for micro-batch queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_available(stream: DataFrame, mode: str, checkpoint: str, sink: Callable) -> StreamingQuery:
    """Start a query over everything available now, resuming from ``checkpoint``.

    ``sink`` receives the configured writer and returns it with its output set.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return sink(writer).start()


def wait_for_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has finished; if one fails, the others stop too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_available(stream: DataFrame, mode: str, checkpoint: str, sink: Callable) -> None:
    """Run one query over everything available now and wait for it."""
    wait_for_all([start_available(stream, mode, checkpoint, sink)])


def parquet_sink(path: str) -> Callable:
    """Append to a Parquet folder; the file sink's log makes each batch land once."""
    return lambda w: w.format("parquet").option("path", path)


def batch_table_sink(path: str, mode: str = "overwrite") -> Callable:
    """Write each micro-batch to ``path``/batch=<id>; a replayed batch rewrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode(mode).parquet(f"{path}/batch={batch_id}")

    return lambda w: w.foreachBatch(write)


def latest_table_sink(path: str) -> Callable:
    """Keep only the newest full result of a complete-mode query under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return lambda w: w.foreachBatch(write)


def show_batches_sink(path: str, rows: int = 20) -> Callable:
    """Write each micro-batch to ``path``/batch=<id> and print its id, size and up to ``rows`` whole rows."""

    def show(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        written = batch.sparkSession.read.schema(batch.schema).parquet(folder)
        print(f"-------- batch {batch_id}: {written.count()} rows --------")
        written.show(rows, truncate=False)

    return lambda w: w.foreachBatch(show)
