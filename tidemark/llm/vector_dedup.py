"""Near duplicates among embeddings, found with Euclidean locality-sensitive hashing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, grid_cells, smallest_linked
from tidemark.llm.storage import stored
from tidemark.llm.wordhash import mix

#: Tables of buckets, projections of a bucket, and width of a projection's steps for unit vectors.
#: At a cosine of 0.93 a projection agrees with probability 0.85 and some table with 0.99.
TABLES, PROJECTIONS, STEP = 32, 12, 2.0
#: Vectors that one task compares at once; larger buckets are dealt to several tasks.
CELL_VECTORS = 2000
#: Cells of up to so many vectors are compared together, so many pairs at once.
SMALL_CELL, PAIRS_AT_ONCE = 8, 20_000


class Buckets:
    """Quantised random projections of unit vectors, a bucket number for each table."""

    def __init__(self, seed: int = 5) -> None:
        self.seed, self.lines, self.shifts = seed, np.zeros((0, 0)), np.zeros(0)

    def __call__(self, unit: np.ndarray) -> np.ndarray:
        if len(self.lines) != unit.shape[1]:
            rng = np.random.default_rng([self.seed, unit.shape[1]])
            self.lines = rng.normal(size=(unit.shape[1], TABLES * PROJECTIONS))
            self.shifts = rng.uniform(0, STEP, TABLES * PROJECTIONS)
        steps = np.floor((unit @ self.lines + self.shifts) / STEP).astype(np.int64).view(np.uint64)
        factor = mix(np.arange(1, PROJECTIONS + 1, dtype=np.uint64)) | np.uint64(1)
        return mix((steps.reshape(len(unit), TABLES, PROJECTIONS) * factor).sum(2, dtype=np.uint64)
                   + np.arange(TABLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by cell (the first three columns), cut so that no cell is in two tables."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        keys = [rows.column(i).to_numpy() for i in range(3)]
        last = np.flatnonzero(np.logical_or.reduce([k != k[-1] for k in keys])) if len(rows) else []
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield rows.slice(0, cut)
        held = rows.slice(cut)
    if held is not None and len(held):
        yield held


def _near_pairs(unit: np.ndarray, found: np.ndarray, table: np.ndarray, part: np.ndarray, whole: np.ndarray,
                begin: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs of rows in the same cell that met in no earlier table; cells begin at ``begin``."""
    ends = np.append(begin[1:], len(unit))
    large = ends - begin > SMALL_CELL
    for s, e in zip(begin[large], ends[large]):
        near = np.triu(unit[s:e] @ unit[s:e].T >= cosine, 1)
        if not whole[s]:
            near &= part[s:e, None] != part[s:e]
        for earlier in found[s:e, :table[s]].T:
            near &= earlier[:, None] != earlier
        a, b = np.nonzero(near)
        yield a + s, b + s
    # Rows of small cells are paired with those after them, all cells together.
    after = np.where(np.repeat(large, ends - begin), 0, np.repeat(ends, ends - begin) - np.arange(len(unit)) - 1)
    a = np.repeat(np.arange(len(unit)), after)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
    for at in range(0, len(a), PAIRS_AT_ONCE):
        x, y = a[at:at + PAIRS_AT_ONCE], b[at:at + PAIRS_AT_ONCE]
        near = (np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine) & (whole[x] | (part[x] != part[y]))
        x, y = x[near], y[near]
        new = ~((found[x] == found[y]) & (np.arange(TABLES) < table[x, None])).any(1)
        yield x[new], y[new]


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """For each vector with near ones in its cell: how many, and the first that it is connected to there."""
    buckets = Buckets()
    for rows in _whole_cells(batches):
        bucket, i, j, part, item, copies = (rows.column(c).to_numpy() for c in range(6))
        data = rows.column(6).to_pylist()
        size = np.array([len(x) for x in data])
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            unit = _unit(np.frombuffer(b"".join(data[r] for r in own)).reshape(len(own), -1))
            cell = np.stack([bucket[own], i[own], j[own]])
            begin = np.flatnonzero(np.append(True, (cell[:, 1:] != cell[:, :-1]).any(0)))
            for a, b in _near_pairs(unit, buckets(unit), bucket[own] & 63, part[own], i[own] == j[own], begin, cosine):
                links = (np.bincount(a, copies[own[b]], len(own)) + np.bincount(b, copies[own[a]], len(own))).astype(np.int64)
                has = np.flatnonzero(links)
                other = own[smallest_linked(len(own), a, b)[has]]
                yield pa.RecordBatch.from_arrays([pa.array(item[own[has]]), pa.array(links[has]), pa.array(item[other])],
                                                 names=["item", "links", "other"])


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of ``cosine`` or more.

    Returns a row per vector: ``vec_id``, ``n_links`` (others linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether it is that one). Vectors that are null, empty or zero, hold
    null or non-finite components, or have no label link with nothing, nor do
    vectors of different length. Repeated rows are linked copies. Other columns
    are ignored.

    Equal vectors are merged first and counted. Each distinct one falls into a
    bucket of every table; only members of a bucket are compared, exactly, in
    double precision. A pair counts in the first table in which it meets. Large
    buckets are dealt to many tasks, and a task returns sums and a forest, not
    all pairs.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: list[bytes | None] = []
            values: list[bytes | None] = []
            for vector, label in zip(batch.column(1), batch.column(2).to_pylist()):
                x = vector.values
                fine = label is not None and x is not None and len(x) and not x.null_count
                x = x.to_numpy() + 0.0 if fine else np.zeros(0)  # -0.0 becomes 0.0
                fine = len(x) > 0 and np.isfinite(x).all() and x.any()
                values.append(x.tobytes() if fine else None)
                names.append(hashlib.blake2b(values[-1], digest_size=16, key=hashlib.sha256(label.encode()).digest()).digest() if fine else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(names, pa.binary()),
                                              pa.array(values, pa.binary())], names=["vec_id", "label", "name", "vector"])

    rows = stored(vectors.selectExpr(f"cast({id_col} as bigint) vec_id", f"cast({vector_col} as array<double>) vector",
                                     f"cast({label_col} as string) label")
                  .mapInArrow(read, "vec_id long, label string, name binary, vector binary"), "vectors")
    distinct = stored(rows.where("name is not null").groupBy("name").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("item", F.xxhash64("name")), "distinct-vectors")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            items, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data = batch.column(2).to_pylist()
            size = np.array([len(x) for x in data])
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                found = buckets(_unit(np.frombuffer(b"".join(data[i] for i in own)).reshape(len(own), -1)))
                found = mix(found + labels[own].view(np.uint64)[:, None] * np.uint64(3) + np.uint64(n))
                found = found & ~np.uint64(63) | np.arange(TABLES, dtype=np.uint64)  # a bucket's last bits name its table
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), pa.array(np.repeat(items[own], TABLES))],
                                                 names=["bucket", "item"])

    filed = distinct.select("item", F.xxhash64("label").alias("label"), "vector").mapInArrow(file, "bucket long, item long")
    cells = grid_cells(stored(filed, "vector-buckets"), "bucket", "item", CELL_VECTORS)

    found = stored(cells.join(distinct.select("item", "copies", "vector"), "item")
                   .select("bucket", "i", "j", "part", "item", "copies", "vector").repartition("bucket", "i", "j")
                   .sortWithinPartitions("bucket", "i", "j").mapInArrow(
                       lambda batches: _compare(batches, cosine), "item long, links long, other long"), "vector-links")
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("item").alias("a"), F.col("other").alias("b")))
    placed = (distinct.join(links, "item", "left").join(groups.withColumnRenamed("node", "item"), "item", "left")
              .select("name", "first", F.coalesce("component", "item").alias("group"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = placed.groupBy("group").agg(F.min("first").alias("smallest"))
    return rows.join(placed.join(smallest, "group").select("name", "n_links", "smallest"), "name", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id"),
        F.coalesce(F.col("smallest") == F.col("vec_id"), F.lit(True)).alias("kept"))
