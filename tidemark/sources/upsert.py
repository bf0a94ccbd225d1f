"""Incremental merge of bar deliveries into a clean table.

State lives under one folder:

* ``decided/`` — the deciding record of every ``(symbol, trade_date)`` seen so
  far, accepted or rejected, partitioned by calendar month;
* ``rejected/batch=<batch>/`` — the deliveries of a batch that were rejected,
  with the reason;
* ``staging/<batch>/`` — the merged months of a batch that is being applied;
* ``commits/<batch>/`` — a one-row marker, written last, holding the batch's
  latest publication time.

Merging is ``max`` over the deciding-record order, which is associative and
idempotent: applying a batch twice, or in pieces in publication order, gives
the same table as deciding over everything at once. Only the months that a
batch has bars of are read and rewritten, so a day's deliveries cost the same
however long the history is. A batch whose staging is complete but whose marker
is missing resumes from its staging, so a stop between the two writes loses
nothing.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.sources.ingest import BAR_COLUMNS, decide_deliveries, validate
from tidemark.sources.schemas import BARS

MONTH = "month"
DECIDED = StructType([*BARS.fields, StructField(MONTH, IntegerType())])
COMMIT_SCHEMA = StructType([StructField("batch_id", StringType()),
                            StructField("last_published_at", TimestampType()),
                            StructField("rows", LongType())])


def _file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def with_month(bars: DataFrame) -> DataFrame:
    """Add the calendar month of each bar as a number such as 202403; 0 for bars without a date."""
    return bars.withColumn(MONTH, F.coalesce(F.year("trade_date") * 100 + F.month("trade_date"), F.lit(0)))


class BarTable:
    """A clean bar table kept current by merging delivery batches."""

    def __init__(self, spark: SparkSession, root: str, instruments: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.instruments = instruments

    @property
    def decided_path(self) -> str:
        return f"{self.root}/decided"

    def _decided(self) -> DataFrame | None:
        # Dynamic partition overwrite leaves no _SUCCESS at the table root; the
        # folder appears only once its first partitions are committed.
        if not path_exists(self.spark, self.decided_path):
            return None
        return self.spark.read.schema(DECIDED).parquet(self.decided_path)

    def _replace_months(self, decided: DataFrame) -> None:
        """Write ``decided`` in place of the months it has rows of; large months become several files."""
        (with_month(decided).hint("rebalance", F.col(MONTH)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(self.decided_path))

    def _commit(self, deliveries: DataFrame, batch_id: str) -> None:
        marker = deliveries.agg(F.lit(batch_id).alias("batch_id"),
                                F.max("published_at").alias("last_published_at"),
                                F.count("*").alias("rows"))
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/{batch_id}")

    def seed_from_ingest(self, decided_path: str, label: str = "ingest") -> None:
        """Start the table from the deciding records an ingest run wrote (accepted and rejected).

        A table that already holds data, or was seeded under ``label`` before,
        is left as it is.
        """
        if self.committed(label) or self._decided() is not None:
            return
        decided = self.spark.read.parquet(decided_path).select(*BAR_COLUMNS)
        self._replace_months(decided)
        self._commit(decided, label)

    def committed(self, batch_id: str) -> bool:
        return path_exists(self.spark, f"{self.root}/commits/{batch_id}/_SUCCESS")

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Apply one batch of raw deliveries; a batch already committed is skipped."""
        if self.committed(batch_id):
            return
        staging = f"{self.root}/staging/{batch_id}"
        resumed = path_exists(self.spark, staging)
        if not path_exists(self.spark, f"{staging}/merged/_SUCCESS"):
            decide_deliveries(batch).write.mode("overwrite").parquet(f"{staging}/incoming")
            merged = incoming = self.spark.read.schema(BARS).parquet(f"{staging}/incoming")
            stored = self._decided()
            if stored is not None:
                months = [row[0] for row in with_month(incoming).select(MONTH).distinct().collect()]
                touched = stored.where(F.col(MONTH).isin(months)).drop(MONTH)
                merged = decide_deliveries(touched.unionByName(incoming))
            merged.write.mode("overwrite").parquet(f"{staging}/merged")
        rejected = validate(self.spark.read.schema(BARS).parquet(f"{staging}/incoming"), self.instruments)[1]
        rejected.write.mode("overwrite").parquet(f"{self.root}/rejected/batch={batch_id}")
        self._replace_months(self.spark.read.schema(BARS).parquet(f"{staging}/merged"))
        self._commit(batch, batch_id)
        if not resumed:  # a folder that a stopped run left behind is not this run's to remove
            fs, folder = _file_system(self.spark, staging)
            fs.delete(folder, True)

    def clean(self) -> DataFrame:
        """The current clean bars."""
        decided = self._decided()
        if decided is None:
            return self.spark.createDataFrame([], BARS)
        return validate(decided, self.instruments)[0]

    def quarantine(self) -> DataFrame:
        """Deciding records that are currently rejected, with the reason."""
        decided = self._decided()
        if decided is None:
            decided = self.spark.createDataFrame([], BARS)
        return validate(decided, self.instruments)[1]

    def rejections(self) -> DataFrame:
        """Every delivery rejected by a merge so far, with the reason and its batch."""
        schema = StructType([*BARS.fields, StructField("reason", StringType()), StructField("batch", StringType())])
        path = f"{self.root}/rejected"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def last_published_at(self):
        """Latest publication time merged so far, or None."""
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return None
        row = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(path).agg(
            F.max("last_published_at")).first()
        return row[0]

