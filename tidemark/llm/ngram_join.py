"""Exact similarity join of texts on their word shingles, with prefix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, grid_cells, smallest_linked
from tidemark.llm.storage import stored
from tidemark.llm.wordhash import Shingler, mix, running

#: Cells of the table of approximate shingle frequencies: it decides the global order only.
FREQUENCY_BITS = 18
SLICES = 64
#: Members that one task compares at once; larger groups are dealt to several tasks.
CELL_MEMBERS = 1000
#: Counters of a set's profile, which bounds its overlap with others.
PROFILE = 512
#: Values that one step of a tree traversal looks up at once.
LOOKUPS = 4_000_000


def least_overlap(n: np.ndarray | int, m: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Common shingles that sets of ``n`` and ``m`` need for a Jaccard similarity of ``percent``."""
    return -(-percent * (n + m) // (100 + percent))


class ShingleTree:
    """Prefix tree of shingle sets, each in the global order, with several shingles to an edge.

    Two sets share a node at some depth when their first shingles up to there
    are the same. ``matches`` walks the tree from the root for many sets at a
    time, counts what each has in common with an edge once for all sets below
    it, and leaves a subtree when even its longest remaining path could not
    reach the overlap that its shortest set needs.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.size = np.array([len(s) for s in sets], np.int64)
        self.percent = percent
        self.begin = np.concatenate([[0], np.cumsum(self.size)])
        _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of a single set match nothing: they all become the number 0, which no set has.
        shared = np.where(count > 1, np.cumsum(count > 1), 0)
        self.tokens = shared[token]
        self.n_tokens = int((count > 1).sum()) + 1
        self.paths = running(mix(token.astype(np.uint64) + np.uint64(1)))

    def _nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The first set below each node at ``depth``, and the node of each set."""
        end = self.begin[:-1] + np.minimum(self.size, depth)
        path = self.paths[end] - self.paths[self.begin[:-1]] + mix(np.minimum(self.size, depth).astype(np.uint64))
        _, first, node = np.unique(path, return_index=True, return_inverse=True)
        return first, node

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (probe, set) of set numbers whose similarity reaches the threshold."""
        has = np.zeros((len(probes), self.n_tokens), bool)
        for i, p in enumerate(probes):
            has[i, self.tokens[self.begin[p]:self.begin[p + 1]]] = True
        has[:, 0] = False
        size = self.size[probes]
        x = np.arange(len(probes))
        at = np.zeros(len(probes), np.int64)
        overlap = np.zeros(len(probes), np.int64)
        below = np.zeros(len(self.size), np.int64)
        depth, width, longest = 0, 8, int(self.size.max())
        while depth < longest and len(x):
            first, node = self._nodes(depth + width)
            parent = below[first]
            order = np.argsort(parent, kind="stable")
            begin = np.searchsorted(parent[order], np.arange(below.max() + 2))
            count = begin[at + 1] - begin[at]
            pick = np.repeat(begin[at] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            x, overlap, at = np.repeat(x, count), np.repeat(overlap, count), order[pick]
            most = np.zeros(len(first), np.int64)
            least = np.full(len(first), longest, np.int64)
            np.maximum.at(most, node, self.size)
            np.minimum.at(least, node, self.size)
            # Length bounds first: they need no look-up.
            need = least_overlap(size[x], np.maximum(least[at], -(-self.percent * size[x] // 100)), self.percent)
            keep = np.minimum(overlap + np.maximum(most[at] - depth, 0), size[x]) >= need
            x, overlap, at, need = x[keep], overlap[keep], at[keep], need[keep]
            edge = self.begin[first][:, None] + np.arange(depth, depth + width)
            edge = np.where(edge < self.begin[first + 1][:, None], self.tokens[np.minimum(edge, len(self.tokens) - 1)], 0)
            step = max(1, LOOKUPS // width)
            for a in range(0, len(x), step):
                overlap[a:a + step] += has[x[a:a + step, None], edge[at[a:a + step]]].sum(1)
            depth += width
            keep = overlap + np.maximum(most[at] - depth, 0) >= need
            x, overlap, at = x[keep], overlap[keep], at[keep]
            below, width = node, width * 2
        if not len(x):
            return x, x
        # At full depth a node is one set, since equal sets were merged before.
        rows = self._nodes(longest + width)[0] if depth < longest else first
        y = rows[at]
        good = overlap >= least_overlap(size[x], self.size[y], self.percent)
        return probes[x[good]], y[good]


def profiles(h: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A row per set: how many of its shingles fall into each of ``PROFILE`` parts of the hash range, 255 at most."""
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    cell = owner * PROFILE + (h % np.uint64(PROFILE)).astype(np.int64)
    return np.minimum(np.bincount(cell, minlength=(len(begin) - 1) * PROFILE), 255).astype(np.uint8).reshape(-1, PROFILE)


def may_link(profile: np.ndarray, size: np.ndarray, part: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a cell could be similar to another one there.

    Two sets have at most the smaller of their counts in common in each part of
    the hash range. A full counter says nothing, so such sets always may.
    """
    may = (profile == 255).any(1)
    if may.any():
        return np.ones(len(size), bool)
    for x in range(len(size)):
        bound = np.minimum(profile[x], profile).sum(1, dtype=np.int64)
        near = bound >= least_overlap(size, size[x], percent)
        near[x] = False
        if part.min() != part.max():
            near &= part != part[x]
        may[x] = near.any()
    return may


def _links(parts: np.ndarray, names: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of a cell as a forest: each linked set with the smallest set that it is connected to."""
    tree = ShingleTree(sets, percent)
    sources = np.flatnonzero(parts == parts.min())
    a, b = [], []
    step = max(1, 32_000_000 // tree.n_tokens)
    for at in range(0, len(sources), step):
        x, y = tree.matches(sources[at:at + step])
        other = x != y if parts.min() == parts.max() else parts[x] != parts[y]
        a.append(x[other])
        b.append(y[other])
    x, y = np.concatenate(a), np.concatenate(b)
    label = smallest_linked(len(sets), x, y)
    linked = np.flatnonzero(label != np.arange(len(sets)))
    return names[linked], names[label[linked]]


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Approximate number of texts with each shingle, by the first bits of its hash.

    Every text counts. The table has a fixed size: each task adds up its own
    and the parts are summed by slice, so the driver gets one small table.
    """
    width = (1 << FREQUENCY_BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, table = Shingler(), np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for _, h, _ in shingler.sets(batch.column(0)):
                table += np.bincount((h >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(table))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in table.reshape(SLICES, width)])],
            names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[key] = total.get(key, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
            names=["slice", "counts"])

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    table = np.zeros((SLICES, width), np.int64)
    for row in rows:
        table[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()


def similar_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Groups of texts connected by links of Jaccard similarity ``percent`` or more.

    A text's set is its distinct shingles of five words; a shorter text has its
    whole word sequence as one. Returns a row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links,
    itself included. Null, empty and blank texts have no shingles and link with
    nothing. Documents with equal sets link. Rows with a null id take part under
    it; repeated rows give repeated results. Other columns are ignored.

    The join is exact. Equal sets are merged first. Shingles get one global
    order, rare ones first, by approximate frequencies over all texts; two
    similar sets then share a shingle among the first of each, so texts that
    share only common passages rarely meet. Texts of like size that meet go to the cells of
    their group if counts of their shingles allow enough in common, and there a prefix tree finds the links (``ShingleTree``). Large
    groups are dealt to many cells, and a cell returns a forest, not all pairs.
    """
    docs = docs.selectExpr(f"cast({id_col} as bigint) doc_id", f"xxhash64({text_col}) key", f"{text_col} text")
    spark = docs.sparkSession

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for row, h, begin in shingler.sets(batch.column(2)):
                total = running(mix(h + np.uint64(7)))
                name = mix(total[begin[1:]] - total[begin[:-1]] + np.diff(begin).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, len(name)) for i in (0, 1)), pa.array(np.diff(begin), pa.int64()),
                     pa.array(name.view(np.int64)), pa.array([x.tobytes() for x in profiles(h, begin)], pa.binary())],
                    names=["doc_id", "key", "n_shingles", "set_id", "profile"])

    signed = stored(docs.mapInArrow(sign, "doc_id long, key long, n_shingles long, set_id long, profile binary"),
                    "shingle-sets")
    order = spark.sparkContext.broadcast(
        (np.log2(_frequencies(docs) + 1.0) * 1024).astype(np.uint64) << np.uint64(48))

    def ordered(h: np.ndarray) -> np.ndarray:
        """Keys that sort shingles by rising frequency and tell them apart."""
        return order.value[(h >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)] | (h & np.uint64((1 << 48) - 1))

    def name_of(h: np.ndarray) -> int:
        return int(mix((mix(h + np.uint64(7)).sum(dtype=np.uint64) + np.uint64(len(h)))[None]).view(np.int64)[0])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(), set()
        for batch in batches:
            for _, h, begin in shingler.sets(batch.column(0)):
                keys, names, firsts, sizes = [], [], [], []
                for a, b in zip(begin[:-1], begin[1:]):
                    name, size = name_of(h[a:b]), int(b - a)
                    if a == b or name in seen:  # a copy in the same task adds nothing
                        continue
                    seen.add(name)
                    first = size + (-percent * size // 100) + 1
                    keys.append(np.sort(np.partition(ordered(h[a:b]), first - 1)[:first]))
                    names.append(name)
                    firsts.append(first)
                    sizes.append(size)
                if keys:
                    place = np.arange(sum(firsts)) - np.repeat(np.cumsum(firsts) - firsts, firsts)
                    size = np.repeat(sizes, firsts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(names, firsts), pa.int64()),
                         pa.array(size.astype(np.int32)), pa.array(place <= size - least_overlap(size, size, percent))],
                        names=["shingle", "set_id", "size", "early"])

    # Of two similar sets, the smaller has a common shingle among its early ones and the larger in its prefix.
    # By rising size, a set therefore belongs to the sets before it if the last early one is not too small.
    by_size = Window.partitionBy("shingle").orderBy("size", F.desc("early"), "set_id")
    before = F.last(F.when(F.col("early"), F.col("size")), True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    meeting = stored(
        docs.select("text").mapInArrow(prefixes, "shingle long, set_id long, size int, early boolean")
        .withColumn("opens", F.coalesce(before * 100 < F.col("size") * percent, F.lit(True)))
        .withColumn("leader", F.last(F.when(F.col("opens"), F.col("set_id")), True).over(
            by_size.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("alone", F.col("opens") & F.lead("opens", 1, True).over(by_size))
        .where("not alone").select("leader", "set_id").distinct(), "shingle-groups")
    # Each distinct set is taken from one text and sent to the cells where its profile allows a link.
    texts = signed.groupBy("set_id").agg(F.min(F.struct("key", "n_shingles", "profile")).alias("text")).select("set_id", "text.*")

    def sift(table: pa.Table) -> pa.Table:
        profile = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.uint8).reshape(-1, PROFILE)
        may = may_link(profile, table.column("n_shingles").to_numpy(), table.column("part").to_numpy(), percent)
        return table.select(["key", "leader", "i", "j", "part"]).filter(pa.array(may))

    wanted = (grid_cells(meeting, "leader", "set_id", CELL_MEMBERS).join(texts, "set_id").groupBy("leader", "i", "j")
              .applyInArrow(sift, "key long, leader long, i long, j long, part long").groupBy("key")
              .agg(F.collect_list(F.struct("leader", "i", "j", "part")).alias("cells")))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(), set()
        for batch in batches:
            keys, cells = batch.column(0).to_pylist(), batch.column(2)
            for row, h, begin in shingler.sets(batch.column(1)):
                for i, (a, b) in enumerate(zip(begin[:-1], begin[1:]), row):
                    if keys[i] in seen:
                        continue
                    seen.add(keys[i])
                    to = cells[i].values
                    yield pa.RecordBatch.from_arrays(
                        [*(to.field(k) for k in range(4)), pa.array(np.full(len(to), name_of(h[a:b]))),
                         pa.array([np.sort(ordered(h[a:b])).tobytes()] * len(to), pa.binary())],
                        names=["leader", "i", "j", "part", "set_id", "shingles"])

    members = docs.join(wanted, "key").select("key", "text", "cells").mapInArrow(
        send, "leader long, i long, j long, part long, set_id long, shingles binary")

    def compare(table: pa.Table) -> pa.Table:
        names, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        found = table.column("shingles").to_pylist()
        a, b = _links(table.column("part").to_numpy()[first], names,
                      [np.frombuffer(found[i], np.uint64) for i in first], percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = members.groupBy("leader", "i", "j").applyInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    grouped = signed.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("group"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
