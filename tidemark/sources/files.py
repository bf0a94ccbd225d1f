"""File sources and sinks: wide close matrices, JSON lines and CSV reports."""

from __future__ import annotations

import csv
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tidemark.sources.ingest import BAR_COLUMNS
from tidemark.sources.schemas import BARS

# Microsecond timestamps survive a text round trip only with six fraction digits.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def price_matrix(bars: DataFrame, value: str = "close") -> DataFrame:
    """One row per session, one column per symbol holding that bar's ``value``.

    The column set is the distinct symbols, which Spark gathers before the
    pivot; each cell is filled by a partial aggregate before the shuffle.
    """
    symbols = [r[0] for r in bars.select("symbol").distinct().orderBy("symbol").collect()]
    return (bars.groupBy("trade_date").pivot("symbol", symbols).agg(F.first(value))
            .withColumnRenamed("trade_date", "date").orderBy("date"))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_wide_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide close file: a date column, then a column of doubles per symbol.

    Symbol columns are taken from the header exactly as written, including
    characters such as ``^``, dots and quoted commas.
    """
    date_col, *symbols = next(csv.reader([spark.read.text(path).limit(1).first()[0]]))
    schema = StructType([StructField(date_col, DateType())]
                        + [StructField(s, DoubleType()) for s in symbols])
    return spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv(path)


def read_price_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide close file into long form: every cell becomes a row, empty cells as null."""
    wide = read_wide_matrix(spark, path)
    date_col, *symbols = wide.columns
    stack = F.explode(F.array(*[F.struct(F.lit(s).alias("symbol"), F.col(f"`{s}`").alias("close"))
                                for s in symbols]))
    return wide.select(F.col(f"`{date_col}`").alias("trade_date"), stack.alias("c")).select(
        "c.symbol", "trade_date", "c.close")


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_bars_json(spark: SparkSession, path: str) -> DataFrame:
    """Read bars written as JSON lines, with the bar schema and microsecond timestamps."""
    return (spark.read.schema(BARS).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
            .select(*BAR_COLUMNS))


OHLCV = StructType([StructField("trade_date", DateType()), StructField("open", DoubleType()),
                    StructField("high", DoubleType()), StructField("low", DoubleType()),
                    StructField("close", DoubleType()), StructField("volume", LongType())])


def _decoded(name: Column) -> Column:
    """Percent-decoding that leaves ``+`` alone, and names that aren't encoded."""
    return F.coalesce(F.try_url_decode(F.regexp_replace(name, r"\+", "%2B")), name)


def read_ohlcv(spark: SparkSession, path: str) -> DataFrame:
    """Read per-symbol OHLCV CSV files named ``<SYMBOL>.csv``; the symbol stands only in the file name.

    Characters that a file name can't hold are percent-encoded in it. The columns
    are read with an explicit schema: a date, then open, high, low, close and volume.
    """
    df = spark.read.schema(OHLCV).option("header", True).csv(path)
    # Spark hands file names over encoded once more.
    file = F.regexp_extract(_decoded(F.col("_metadata.file_name")), r"(?s)^(.*)\.csv$", 1)
    return df.select(_decoded(file).alias("symbol"), *[f.name for f in OHLCV.fields])


def write_ohlcv(spark: SparkSession, bars: DataFrame, path: str) -> None:
    """Write one CSV file per symbol to ``path``, named after it, as :func:`read_ohlcv` reads them.

    Spark writes a folder per symbol, in parallel; then each file gets its name,
    which is one step of the file system per symbol.
    """
    # Files whose names begin with a dot or an underscore are hidden from Spark.
    encoded = F.regexp_replace(F.url_encode("symbol"), r"\+", "%20")
    encoded = F.regexp_replace(F.regexp_replace(encoded, r"^\.", "%2E"), "^_", "%5F")
    staging = f"{path}/_{uuid.uuid4().hex}"
    columns = [F.col("trade_date").alias("date"), *(f.name for f in OHLCV.fields[1:])]
    (bars.select(encoded.alias("file"), *columns).repartition("file").sortWithinPartitions("file", "date")
     .write.option("header", True).partitionBy("file").csv(staging))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staging)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for part in fs.globStatus(hadoop.Path(f"{staging}/file=*/part-*.csv")):
        name = unquote(part.getPath().getParent().getName().removeprefix("file="))
        fs.rename(part.getPath(), hadoop.Path(path, f"{name}.csv"))
    fs.delete(folder, True)


def read_by_symbol(spark: SparkSession, path: str) -> DataFrame:
    """Read the folders written by :func:`write_by_symbol`; the symbol comes from the folder."""
    schema = StructType([StructField("symbol", StringType()), *OHLCV.fields])
    return spark.read.schema(schema).option("header", True).csv(path).select(
        "symbol", *[f.name for f in OHLCV.fields])


def write_by_symbol(df: DataFrame, path: str) -> None:
    """One folder of CSV files per symbol."""
    df.repartition("symbol").write.mode("overwrite").option("header", True).partitionBy(
        "symbol").csv(path)
