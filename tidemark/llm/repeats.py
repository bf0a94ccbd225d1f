"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import deal
from tidemark.llm.storage import stored
from tidemark.llm.wordhash import Powers, byte_values, mix, running, text_chunks

#: Bytes of a sampled suffix that name it; every string of ``length`` bytes must hold some whole names.
NAME = 64
#: Contexts of one name that a task compares at once; more are dealt to several tasks.
CELL_CONTEXTS = 20_000
#: Bytes of contexts that a task compares at once.
SLAB = 4 << 20
_LOW = np.uint64((1 << 32) - 1)


class StringHasher:
    """Hashes of any substrings of a chunk of bytes from one running sum."""

    def __init__(self) -> None:
        self.powers, self.values = Powers(), byte_values(fold_case=False)

    def sums(self, data: np.ndarray) -> np.ndarray:
        self.powers.upto(len(data) + 1)
        return running(self.values[data] * self.powers.up[:len(data)])

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.powers.down[start] + (end - start).astype(np.uint64))


def _window_starts(size: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    """Places in a chunk where a string of ``length`` bytes starts that lies in one text."""
    count = np.maximum(size - length + 1, 0)
    return np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, length: int, hasher: StringHasher) -> tuple[np.ndarray, ...]:
    """Sample suffixes by content, and give each the strings of ``length`` bytes that it stands for.

    Of the suffixes that begin inside a string, with their whole name in it, the
    string belongs to the one with the least name, the leftmost on a tie. That
    depends on the string's bytes alone, so equal strings belong to suffixes of
    equal names at the same distance. Returns for each sampled suffix its text,
    the first string's place in the text, how many more follow, its name, and
    the hash of all bytes that its strings cover.
    """
    sums = hasher.sums(data)
    starts = _window_starts(np.diff(offsets), offsets[:-1], length)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(data) - NAME + 1)
    name = hasher.hashes(sums, at, at + NAME)
    least, span, wide = (name & ~_LOW) | at.astype(np.uint64), 1, length - NAME + 1
    while span * 2 <= wide:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(least) - (wide - span)], least[wide - span:])
    owner = (least[starts] & _LOW).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    low, high = starts[first], starts[last]
    text = np.searchsorted(offsets, low, "right") - 1
    return text, low - offsets[text], high - low, name[owner[first]], hasher.hashes(sums, low, high + length)


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Texts are judged as UTF-8 bytes. A string is repeated when it starts
    anywhere else too, in the same text or another, overlapping or not; strings
    don't cross texts. Returns a row per document: ``doc_id``, ``spans`` (start
    and end of each removed run) and ``kept`` (the other bytes). Null texts
    count as empty; copies of a text, also repeated rows, lose all their bytes
    when they have ``length`` or more. Other columns are ignored.

    No suffix array is built. Places are sampled by content, so copies have the
    same ones, and meet across the corpus by hashes of the 64 bytes there, which
    takes far less disk than an order of all suffixes. A sampled place whose strings
    all occur elsewhere in one piece is settled by two hashes. Where only the
    names agree, the bytes around them are fetched and compared string by
    string. Copies within a task are merged before the shuffle.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found = StringHasher(), []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in text_chunks(batch.column(1)):
                text, *rest = sampled_suffixes(data, offsets, length, hasher)
                found.append((keys[row + text], *rest))
        if not found:
            return
        key, low, more, name, whole = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((low, key, whole, name))
        key, low, more, name, whole = (x[order] for x in (key, low, more, name, whole))
        new = np.ones(len(key), bool)
        new[1:] = (name[1:] != name[:-1]) | (whole[1:] != whole[:-1])
        seen = np.diff(np.append(np.flatnonzero(new), len(key)))
        copies = np.repeat(np.minimum(seen, 2), seen)
        keep = new.copy()
        keep[1:] |= (key[1:] != key[:-1]) | (low[1:] != low[:-1])
        # Later copies are settled: a name of their own lets them travel anywhere.
        name = np.where(new, name, mix(key.view(np.uint64) + mix(low.astype(np.uint64))))
        for a in range(0, len(key), 100_000):
            pick = np.flatnonzero(keep[a:a + 100_000]) + a
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[pick]) for x in (name.view(np.int64), whole.view(np.int64), key, low, more, copies.astype(np.int32))],
                names=["name", "whole", "key", "low", "more", "copies"])

    named = Window.partitionBy("name")
    same = Window.partitionBy("name", "whole")
    shared = stored(
        docs.select("key", "text").mapInArrow(sample, "name long, whole long, key long, low long, more long, copies int")
        .withColumn("same", F.sum("copies").over(same)).withColumn("nth", F.row_number().over(same.orderBy("key", "low")))
        .withColumn("all", F.sum("copies").over(named)).where("all > 1")
        .withColumn("fewest", F.min("same").over(named))
        .withColumn("parts", F.ceil(F.sum(F.when(F.col("nth") == 1, 1)).over(named) / F.lit(CELL_CONTEXTS)))
        .select("name", "key", "low", "more", "parts", (F.col("same") > 1).alias("settled"),
                ((F.col("nth") == 1) & (F.col("fewest") == 1)).alias("open")), "sampled-suffixes")

    wanted = (deal(shared.where("open").withColumn("place", F.struct("key", "low")), "place")
              .groupBy("key").agg(F.collect_list(F.struct(
                  F.xxhash64("name", "i", "j").alias("cell"), "low", "more", "settled")).alias("wanted")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(batch.num_rows):
                key = batch.column(0)[at].as_py()
                if key in seen:
                    continue
                seen.add(key)
                data, want = batch.column(1)[at].as_py().encode(), batch.column(2)[at].values
                low, more = want.field("low").to_numpy(), want.field("more").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [want.field("cell"), pa.array(np.full(len(low), key)), want.field("low"), want.field("settled"),
                     pa.array([data[a:a + m + length] for a, m in zip(low.tolist(), more.tolist())], pa.binary())],
                    names=["cell", "key", "low", "settled", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StringHasher()

        def repeated(table: pa.Table) -> pa.RecordBatch:
            # A context that is in several cells must not be taken for its own copy.
            places = mix(table.column("key").to_numpy().view(np.uint64) + mix(table.column("low").to_numpy().view(np.uint64)))
            table = table.take(np.unique(places, return_index=True)[1])
            parts = table.column("bytes").to_pylist()
            size = np.array([len(x) for x in parts])
            begin = np.concatenate([[0], np.cumsum(size)])
            starts = _window_starts(size, begin[:-1], length)
            h = hasher.hashes(hasher.sums(np.frombuffer(b"".join(parts), np.uint8)), starts, starts + length)
            order = np.argsort(h)
            twin = h[order][1:] == h[order][:-1]
            again = np.zeros(len(h), bool)
            again[order[1:][twin]] = True
            again[order[:-1][twin]] = True
            own = np.searchsorted(begin, starts, "right") - 1
            again &= ~table.column("settled").to_numpy()[own]
            starts, own = starts[again], own[again]
            new = np.ones(len(starts), bool)
            new[1:] = (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(starts)) - 1 if len(starts) else first
            own = own[first]
            return pa.RecordBatch.from_arrays(
                [pa.array(table.column("key").to_numpy()[own]), pa.array(table.column("low").to_numpy()[own] + starts[first] - begin[own]),
                 pa.array(starts[last] - starts[first])], names=["key", "low", "more"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= SLAB:
                # The last cell may go on in the next batch.
                table = pa.Table.from_batches(held).combine_chunks()
                cell = table.column("cell").to_numpy()
                end = int(np.searchsorted(np.cumsum(cell != cell[-1]), (cell != cell[-1]).sum())) + 1 if cell[0] != cell[-1] else 0
                if end:
                    yield repeated(table.slice(0, end))
                    held = table.slice(end).to_batches()
        if held:
            yield repeated(pa.Table.from_batches(held))

    contexts = docs.join(wanted, "key").select("key", "text", "wanted").mapInArrow(
        fetch, "cell long, key long, low long, settled boolean, bytes binary")
    found = contexts.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "key long, low long, more long")
    covered = shared.where("settled").select("key", "low", "more").union(found).groupBy("key").agg(
        F.collect_set(F.struct("low", "more")).alias("covered"))
    span = "doc_id long, spans array<struct<start:long,end:long>>, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for at in range(batch.num_rows):
                data, runs = batch.column(1)[at].as_py().encode(), []
                cover = batch.column(2)[at].values
                if cover is not None:
                    low = cover.field("low").to_numpy()
                    order = np.argsort(low)
                    low, end = low[order], np.maximum.accumulate((low + cover.field("more").to_numpy() + length)[order])
                    new = np.append(True, low[1:] > end[:-1])
                    runs = list(zip(low[new].tolist(), end[np.append(new[1:], True)].tolist()))
                spans.append([{"start": a, "end": b} for a, b in runs])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], names=["doc_id", "spans", "kept"])

    return docs.join(covered, "key", "left").select("doc_id", "text", "covered").mapInArrow(cut, span)
