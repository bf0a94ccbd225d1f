"""Return-outlier alerts kept current as bar deliveries stream in.

After each micro-batch is merged into the clean bar table, the 20-bar
z-scores of the symbols the batch touched are recomputed from their clean
history (a correction can move up to twenty later z-scores), compared with
the alerts stored for those symbols, and the differences are appended to an
event log as ``raise`` or ``retract``. The current alerts are stored in a fixed number
of buckets of symbols, and those of the touched symbols are then rewritten.
Each touched symbol also gets a marker row, so a bucket whose alerts all
disappear is still replaced.

Event files are written per batch id and a commit marker is written last, so
replaying a batch after a restart rewrites the same files instead of adding
to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from tidemark.operators.returns import log_returns
from tidemark.operators.rolling import rolling_zscore
from tidemark.sources.upsert import BarTable, path_exists
from tidemark.streaming.ingest import deliveries_stream, start_ingest

RAISE, RETRACT = "raise", "retract"

STATE_SCHEMA = StructType([StructField("symbol", StringType()), StructField("trade_date", DateType()),
                           StructField("r", DoubleType()), StructField("z", DoubleType()),
                           StructField("marker", BooleanType()), StructField("bucket", IntegerType())])

#: Parts of the stored alerts: a batch writes this many files at most, however many symbols it touches.
BUCKETS = 64


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.lit(BUCKETS)).cast("int"))


class AlertTable:
    """Current |z| > ``threshold`` alerts and the log of their changes."""

    def __init__(self, spark: SparkSession, root: str, window: int = 20, threshold: float = 3.0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.window = window
        self.threshold = threshold

    @property
    def state_path(self) -> str:
        return f"{self.root}/buckets"

    def _state(self) -> DataFrame | None:
        if not path_exists(self.spark, self.state_path):
            return None
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.state_path).select(
            *[f.name for f in STATE_SCHEMA.fields])

    def refresh(self, table: BarTable, batch: DataFrame, label: str) -> None:
        """Recompute alerts of the symbols in ``batch`` and log what changed."""
        done = f"{self.root}/commits/{label}"
        if path_exists(self.spark, f"{done}/_SUCCESS"):
            return
        touched = batch.where(F.col("symbol").isNotNull()).select("symbol").distinct()
        bars = table.clean().join(touched, "symbol", "left_semi")
        z = rolling_zscore(log_returns(bars), self.window)
        fresh = z.where(F.abs("z") > self.threshold).select("symbol", "trade_date", "r", "z")
        staged = f"{self.root}/staging/{label}"
        if not path_exists(self.spark, f"{staged}/_SUCCESS"):
            markers = touched.select("symbol", F.lit(None).cast("date").alias("trade_date"),
                                     F.lit(None).cast("double").alias("r"),
                                     F.lit(None).cast("double").alias("z"),
                                     F.lit(True).alias("marker"))
            rows = with_bucket(fresh.withColumn("marker", F.lit(False)).unionByName(markers))
            stored = self._state()
            if stored is not None:  # other symbols of the buckets that are written anew
                buckets = with_bucket(touched).select("bucket").distinct()
                rows = rows.unionByName(stored.join(F.broadcast(buckets), "bucket", "left_semi")
                                        .join(touched, "symbol", "left_anti"))
            rows.write.mode("overwrite").parquet(staged)
        new_state = self.spark.read.schema(STATE_SCHEMA).parquet(staged)
        new_alerts = (new_state.where(~F.col("marker")).join(touched, "symbol", "left_semi")
                      .drop("marker", "bucket"))
        events = f"{self.root}/events/batch={label}"
        # Events are diffed against the state before this batch, so they are
        # written before the state is replaced and never rewritten on replay.
        if not path_exists(self.spark, f"{events}/_SUCCESS"):
            old = self._state()
            if old is None:
                old_alerts = new_alerts.limit(0)
            else:
                old_alerts = (old.where(~F.col("marker")).join(touched, "symbol", "left_semi")
                              .drop("marker", "bucket"))
            keys = ["symbol", "trade_date"]
            raised = new_alerts.join(old_alerts.select(*keys), keys, "left_anti").withColumn(
                "action", F.lit(RAISE))
            retracted = old_alerts.join(new_alerts.select(*keys), keys, "left_anti").withColumn(
                "action", F.lit(RETRACT))
            raised.unionByName(retracted).write.mode("overwrite").parquet(events)
        (new_state.repartition("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.state_path))
        self.spark.range(1).write.mode("overwrite").parquet(done)

    def alerts(self) -> DataFrame:
        """The current alerts: ``(symbol, trade_date, r, z)``."""
        state = self._state()
        if state is None:
            return self.spark.createDataFrame([], "symbol string, trade_date date, r double, z double")
        return state.where(~F.col("marker")).select("symbol", "trade_date", "r", "z")

    def events(self) -> DataFrame:
        """Every raise and retraction so far, with the batch that caused it."""
        return self.spark.read.parquet(f"{self.root}/events")


def run_outlier_alerts(spark: SparkSession, source_dir: str, instruments: DataFrame, root: str,
                       files_per_batch: int = 1) -> AlertTable:
    """Stream every delivery file in ``source_dir`` into a clean table and keep alerts current."""
    root = root.rstrip("/")
    table = BarTable(spark, f"{root}/bars", instruments)
    alerts = AlertTable(spark, f"{root}/alerts")
    query = start_ingest(deliveries_stream(spark, source_dir, files_per_batch), table,
                         f"{root}/_checkpoint",
                         after_merge=lambda batch, label: alerts.refresh(table, batch, label))
    query.awaitTermination()
    return alerts
