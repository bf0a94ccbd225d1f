"""Token ids of a corpus in ORC files that readers can prune and split."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoder import shared_encoder

FILE_COLUMNS = "doc_id long, part int, position long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to ``path`` in rising order of document id.

    A document is its text's ids and ``end_id``; a null or empty text is the end
    id alone, repeated ids stay next to each other and null ids come first.
    Other columns are ignored. The table is cut into ranges of document ids, one
    ORC file each. ORC writes the ids with its integer run-length encoding and
    keeps minima and maxima of ``doc_id`` for each stripe and row group and a
    Bloom filter on it, so a look-up reads few row groups and stripes are read
    in parallel. ``part`` numbers the files in order and ``position`` counts the
    ids before a document in its file, which is all that ``read_token_files``
    needs to place every document in the whole stream.
    """
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, position = shared_encoder(rules.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                ids, begin = encoder.encode(rows.column(1).to_pylist())
                ids = np.insert(ids, begin[1:], np.uint32(end_id)).astype(np.int32)
                begin = begin + np.arange(len(begin))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(rows.num_rows, part, np.int32)),
                     pa.array(position + begin[:-1]), pa.array(np.diff(begin)),
                     pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids))],
                    names=["doc_id", "part", "position", "n_tokens", "ids"])
                position += int(begin[-1])

    (docs.selectExpr(f"cast({id_col} as bigint) doc_id", f"{text_col} text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, FILE_COLUMNS)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", "1000").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    The files' offsets, one number each, go to the ids, which are not moved.
    """
    rows = spark.read.schema(FILE_COLUMNS).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids")


def with_checksum(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            flat = np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), "<u4")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
