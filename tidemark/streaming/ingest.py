"""Streaming ingest of bar deliveries into the clean bar table.

Deliveries arrive as Parquet files in publication order. Each micro-batch is
merged into a :class:`~tidemark.sources.upsert.BarTable` under its batch id;
the merge keeps, per ``(symbol, trade_date)``, the record that is latest by
publication time, so no delivery is ever dropped for lateness: a correction
weeks after its session still replaces the stored bar. Merging is idempotent
per batch id and the stream's checkpoint records which files formed which
batch, so a query restarted from its checkpoint replays an unfinished batch
under the same id and ends with the same table, nothing lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.ingest import BAR_COLUMNS
from tidemark.sources.schemas import BARS
from tidemark.sources.upsert import BarTable


def deliveries_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw deliveries read as a stream of Parquet files with the explicit bar schema."""
    return (spark.readStream.schema(BARS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir).select(*BAR_COLUMNS))


def batch_label(batch_id: int) -> str:
    return f"{batch_id:010d}"


def start_ingest(stream: DataFrame, table: BarTable, checkpoint_dir: str,
                 after_merge: Callable[[DataFrame, str], None] | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start a query that merges each micro-batch into ``table``.

    ``after_merge(batch, label)`` runs once the batch is merged, for work that
    follows the clean table (such as alerts). With ``available_now`` the
    query processes what is in the source and stops; otherwise it keeps
    polling.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        table.merge(batch, label)
        if after_merge is not None:
            after_merge(batch, label)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def run_stream_ingest(spark: SparkSession, source_dir: str, instruments: DataFrame, root: str,
                      files_per_batch: int = 1) -> BarTable:
    """Ingest every delivery file now in ``source_dir`` and stop; resumes from ``root`` if run before.

    State lives under ``root``: the table itself and the stream checkpoint.
    """
    table = BarTable(spark, root, instruments)
    query = start_ingest(deliveries_stream(spark, source_dir, files_per_batch), table,
                         f"{root.rstrip('/')}/_checkpoint")
    query.awaitTermination()
    return table
