"""Packing of tokenised documents into sequences of equal attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.encoder import shared_encoder

#: Cost of a piece of n tokens: LINEAR * n for the dense layers, QUADRATIC * n * n for attention.
LINEAR, QUADRATIC = 1.0, 1.0 / 4096


def assign(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Deal documents to sequences: (document, start, length, sequence, offset).

    Whole stretches of ``capacity`` tokens are sequences of their own. What is
    left of the documents goes, longest first, to the sequence of the lowest
    estimated cost that has capacity left; a piece longer than that capacity is
    cut and its rest goes on to the next cheapest. There are just enough
    sequences for all tokens, so together they have less than one sequence of
    padding.
    """
    sequence = 0
    rests = []
    for document, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            yield document, start, capacity, sequence, 0
            sequence += 1
        if n % capacity:
            rests.append((n % capacity, document))
    open_ = [(0.0, sequence + i, 0) for i in range(-(-sum(n for n, _ in rests) // capacity))]
    for n, document in sorted(rests, key=lambda x: (-x[0], x[1])):
        start = lengths[document] - n
        while n:
            cost, to, filled = open_[0]
            part = min(n, capacity - filled)
            yield document, start, part, to, filled
            if filled + part < capacity:
                heapq.heapreplace(open_, (cost + LINEAR * part + QUADRATIC * part * part, to, filled + part))
            else:
                heapq.heappop(open_)
            start, n = start + part, n - part


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1,
                   window_tokens: int = 2_000_000, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Each document is its text's ids and ``end_id``; a null or empty text is the
    end id alone. Returns a row per piece: ``doc_id``, ``start`` (the document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).
    Repeated rows and null ids are packed like any others; other columns are
    ignored, and an empty table gives no rows.

    Every task packs the documents it reads, ``window_tokens`` at a time, so
    nothing is shuffled and memory is bounded; only the last sequences of a
    window have padding, less than ``capacity`` in total.
    """
    rules = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(rules.value)
        first = TaskContext.get().partitionId() << 40
        keys: list[int | None] = []
        found: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal first, held
            rows = list(assign([len(x) for x in found], capacity))
            columns = list(zip(*rows)) if rows else [()] * 5
            out = pa.RecordBatch.from_arrays([
                pa.array([keys[d] for d in columns[0]], pa.int64()), pa.array(columns[1], pa.int64()),
                pa.array(columns[2], pa.int64()),
                pa.array([found[d][s:s + n].tobytes() for d, s, n, _, _ in rows], pa.binary()),
                pa.array([len(found[d]) for d in columns[0]], pa.int64()),
                pa.array([first + s for s in columns[3]], pa.int64()), pa.array(columns[4], pa.int64())],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += max(columns[3], default=-1) + 1
            keys.clear()
            found.clear()
            held = 0
            return out

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids, begin = encoder.encode(part.column(1).to_pylist())
                for key, a, b in zip(part.column(0).to_pylist(), begin[:-1], begin[1:]):
                    keys.append(key)
                    found.append(np.append(ids[a:b], np.uint32(end_id)).astype("<u4"))
                    held += int(b - a) + 1
                if held >= window_tokens:
                    yield flush()
        if keys:
            yield flush()

    return docs.selectExpr(f"cast({id_col} as bigint) doc_id", f"{text_col} text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
