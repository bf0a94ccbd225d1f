"""Raw bar deliveries to one validated bar per symbol and session.

The feed delivers records, not bars: re-deliveries, corrections published days
later, many intraday snapshots for the index. For each ``(symbol, trade_date)``
the record with the latest ``published_at`` decides; ties go to the greatest
close with null and NaN last, then to the greatest remaining values so the
choice never depends on row order. Earlier records are superseded and never
used as a fallback, even when the deciding record is then rejected.

The choice is a ``max`` over a struct, grouped by key: Spark aggregates
partially before the shuffle, so a hot key (the index's snapshots) is already
reduced on the map side.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.stats import nan_to_null
from tidemark.sources.schemas import BARS

BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "published_at"]

# Rejection reasons, in the order they are checked.
UNKNOWN_SYMBOL = "unknown_symbol"
NOT_A_WEEKDAY = "not_a_weekday"
BAD_CLOSE = "bad_close"
HIGH_BELOW_LOW = "high_below_low"


def delivery_record() -> Column:
    """A delivery's values in the order that decides between deliveries: the greatest record counts."""
    return F.struct(
        F.col("published_at").alias("published_at"),
        nan_to_null("close").alias("close"),
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        F.col("volume").alias("volume"),
    )


def decide_deliveries(raw: DataFrame) -> DataFrame:
    """One deciding record per ``(symbol, trade_date)``; NaN prices become null."""
    return (raw.groupBy("symbol", "trade_date")
            .agg(F.max(delivery_record()).alias("d"))
            .select("symbol", "trade_date", "d.open", "d.high", "d.low", "d.close",
                    "d.volume", "d.published_at"))


def rejection_reason(known: Column, close: Column, high: Column, low: Column) -> Column:
    """Why a deciding record is no clean bar; null when it is one. ``known``: whether the security master has its symbol."""
    return (F.when(~F.coalesce(known, F.lit(False)), F.lit(UNKNOWN_SYMBOL))
            .when(F.weekday("trade_date") >= 5, F.lit(NOT_A_WEEKDAY))
            .when(close.isNull() | (close <= 0), F.lit(BAD_CLOSE))
            .when(high < low, F.lit(HIGH_BELOW_LOW)))


def _with_reason(decided: DataFrame, instruments: DataFrame) -> DataFrame:
    known = instruments.select("symbol").distinct().withColumn("_known", F.lit(True))
    return (decided.join(known, "symbol", "left")
            .withColumn("reason", rejection_reason(*(F.col(c) for c in ("_known", "close", "high", "low"))))
            .drop("_known"))


def validate(decided: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decided records into ``(clean, quarantine)``; quarantine carries ``reason``."""
    tagged = _with_reason(decided, instruments)
    clean = tagged.where(F.col("reason").isNull()).select(*BAR_COLUMNS)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*BAR_COLUMNS, "reason")
    return clean, rejected


def clean_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """The validated bar table: one row per accepted ``(symbol, trade_date)``."""
    return validate(decide_deliveries(bars), instruments)[0]


@dataclass
class IngestReport:
    read: int
    superseded: int
    rejected: int
    written: int
    clean_path: str
    quarantine_path: str


def ingest_bars(spark: SparkSession, bars: DataFrame, instruments: DataFrame,
                out_dir: str) -> IngestReport:
    """Write the clean table (sorted by symbol and session) and the quarantine under ``out_dir``.

    The decided records are materialised once as Parquet so that the clean and
    quarantine writes and the counts read the same table rather than
    recomputing the shuffle.
    """
    decided_path = f"{out_dir}/decided"
    clean_path = f"{out_dir}/clean"
    quarantine_path = f"{out_dir}/quarantine"
    _with_reason(decide_deliveries(bars), instruments).write.mode("overwrite").parquet(decided_path)
    tagged = spark.read.parquet(decided_path)
    clean = tagged.where(F.col("reason").isNull()).select(*BAR_COLUMNS)
    # Files in order hold few symbols each; a folder per symbol would make as many files as there are symbols.
    (clean.repartition("symbol").sortWithinPartitions("symbol", "trade_date")
     .write.mode("overwrite").parquet(clean_path))
    (tagged.where(F.col("reason").isNotNull()).select(*BAR_COLUMNS, "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    read = bars.count()
    counts = tagged.agg(F.count("*").alias("decided"),
                        F.count_if(F.col("reason").isNotNull()).alias("rejected")).first()
    report = IngestReport(read=read, superseded=read - counts["decided"],
                        rejected=counts["rejected"],
                        written=counts["decided"] - counts["rejected"],
                        clean_path=clean_path, quarantine_path=quarantine_path)
    spark.createDataFrame([(report.read, report.superseded, report.rejected, report.written)],
                          "read long, superseded long, rejected long, written long").write.mode(
        "overwrite").json(f"{out_dir}/counts")
    return report


def snapshot_key(spark: SparkSession, *paths: str) -> str:
    """A digest of every file under ``paths``: name, size and modification time.

    Any new, replaced or removed delivery file changes the key. Spark lists the
    files, in parallel when there are many, and reads none of their contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    entry = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(entry)).first()
    return hashlib.sha256(f"{count} {total}".encode()).hexdigest()[:24]


def code_version(function: Callable) -> str:
    """A digest of the module that defines ``function``, for keys of tables that it computes."""
    return hashlib.sha256(inspect.getsource(inspect.getmodule(function)).encode()).hexdigest()[:8]


def bars_snapshot(spark: SparkSession, data_dir: str) -> str:
    """Name of the current raw snapshot of ``data_dir``: code version and listing digest."""
    base = data_dir.rstrip("/")
    return f"{code_version(clean_bars)}-{snapshot_key(spark, f'{base}/bars.parquet', f'{base}/instruments.parquet')}"


def stored_clean_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored clean bar table of ``data_dir``, built once per raw snapshot.

    Deduplicating raw deliveries is the costliest step of every job, and a job
    that uses the clean bars in several branches (returns, the benchmark, last
    closes) would otherwise repeat it per branch. The table is written under
    the shared work folder, keyed by the raw files' listing, partitioned by
    symbol in memory and sorted by session, with each bar's log return ``r``
    from the previous clean close; a later job over the same deliveries reads
    it, and changed deliveries get a new key and a fresh build. Each build
    writes its own folder, so concurrent builders never overwrite each other.
    """
    from tidemark.session import work_dir
    from tidemark.sources.tables import read_table

    base = data_dir.rstrip("/")
    root = f"{work_dir(spark)}/clean-bars/{bars_snapshot(spark, base)}"
    done = completed_build(spark, root)
    if done is None:
        done = f"{root}/{uuid.uuid4().hex[:12]}"
        table = clean_bars(read_table(spark, base, "bars"), read_table(spark, base, "instruments"))
        prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
        (table.repartition("symbol").sortWithinPartitions("symbol", "trade_date")
         .withColumn("r", F.ln(F.col("close") / prev))
         .write.mode("overwrite").parquet(done))
    return done


def stored_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bar table of ``data_dir`` (see :func:`stored_clean_path`)."""
    return read_clean(spark, stored_clean_path(spark, data_dir))


def stored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(symbol, trade_date, r)`` for every clean bar with a previous clean bar, as stored."""
    return (spark.read.parquet(stored_clean_path(spark, data_dir))
            .where(F.col("r").isNotNull()).select("symbol", "trade_date", "r"))


def completed_build(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """The first finished build folder (one holding ``marker``) under ``root``, if any."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    for st in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        candidate = st.getPath()
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(candidate, marker)):
            return f"{root.rstrip('/')}/{candidate.getName()}"
    return None


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read a clean table written by :func:`ingest_bars`, in the declared column order."""
    return spark.read.schema(BARS).parquet(clean_path).select(*BAR_COLUMNS)


# DuckDB form of the clean bar table, as common table expressions ``decided``
# and ``clean`` over the raw views ``bars`` and ``instruments``.
CLEAN_BARS_CTE = """
decided AS (
  SELECT symbol, trade_date, open, high, low, close, volume, published_at FROM (
    SELECT symbol, trade_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, published_at,
           row_number() OVER (PARTITION BY symbol, trade_date ORDER BY published_at DESC,
             CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
             CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
             CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
             CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn
    FROM bars) WHERE rn = 1),
clean AS (
  SELECT * FROM decided
  WHERE symbol IN (SELECT symbol FROM instruments)
    AND isodow(trade_date) < 6
    AND close IS NOT NULL AND close > 0
    AND NOT coalesce(high < low, false)),
benchmark AS (SELECT symbol FROM instruments WHERE is_benchmark),
rets AS (
  SELECT symbol, trade_date, close,
         ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date)) AS r
  FROM clean)
"""
