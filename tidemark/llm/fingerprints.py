"""Document fingerprints of improbable byte windows, compared by the bits that their Bloom filters share.

Every 64-byte window of a text has an entropy. Windows whose entropy is rare in
the corpus tell texts apart best, so of each stretch of neighbouring windows
the rarest is chosen, and windows chosen often enough are the text's features.
Features go into a chain of small Bloom filters in the order of the text: a
changed part of a text changes its own filters and leaves the others alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordhash import mix, text_chunks

WINDOW = 64
LEVELS = 768
#: Windows below this level (one character over and over) are in too many texts to tell them apart.
LEAST_LEVEL = 80
#: A feature is the rarest window of at least this many of the stretches of 64 windows that hold it.
LEAST_VOTES = 16
#: In texts of fewer bytes every window is a feature, also those that begin before the text.
SHORT_BYTES = 256
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
CHUNK = 1 << 18
_COUNTS = np.arange(WINDOW + 2)
#: count * log2(count) of a byte's count in a window, in whole 65536ths so that sums are exact.
_WEIGHTS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 65536).astype(np.int32)
_GAIN = np.diff(_WEIGHTS)
_MOST = int(_WEIGHTS[WINDOW])
_MULTIPLIERS = np.random.default_rng(64).integers(0, 1 << 63, (WINDOW // 8, HASHES), np.uint64) * np.uint64(2) + np.uint64(1)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy from 0 to 768 of the window that ends at each byte; the first 63 windows are cut short."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    equal = np.empty(len(data), bool)
    for gap in range(1, min(WINDOW, len(data))):
        same = equal[gap:]
        np.equal(data[gap:], data[:-gap], out=same)
        for counts in (before[gap:], after[:-gap]):
            np.add(counts, same.view(np.uint8), out=counts)
    # A byte adds to the sum when it enters the window and takes from it when it leaves.
    change = _GAIN[before]
    change[WINDOW:] -= _GAIN[after[:-WINDOW]]
    return (_MOST - np.cumsum(change, dtype=np.int32)) * 2 >> 16


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with 63 zero bytes before each, and where each begins; so no window holds two texts."""
    starts = offsets[:-1] + (WINDOW - 1) * np.arange(1, len(offsets))
    out = np.zeros(len(data) + (WINDOW - 1) * (len(offsets) - 1), np.uint8)
    for to, a, b in zip(starts, offsets[:-1], offsets[1:]):
        out[to:to + b - a] = data[a:b]
    return out, starts


def _between(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges."""
    inside = np.zeros(n, bool)
    for a, b in zip(begin, end):
        inside[a:b] = True
    return inside


def level_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many windows of the whole corpus have each entropy level."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), CHUNK):
                text, starts = _padded(data, offsets)
                whole = _between(len(text), starts + WINDOW - 1, starts + np.diff(offsets))
                total += np.bincount(entropy_levels(text)[whole], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(total)], names=["level", "n"])

    found = docs.selectExpr(f"{text_col} text").mapInArrow(count, "level long, n long")
    counts = np.zeros(LEVELS + 1, np.int64)
    for level, n in found.groupBy("level").agg(F.sum("n")).collect():
        counts[level] = n
    return counts


class Fingerprinter:
    """Fingerprints of texts, given the corpus's ``level_counts``.

    Only fingerprints made with the same counts can be compared; keep the
    counts to fingerprint later documents.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.rank = np.empty(LEVELS + 1, np.int64)
        self.rank[np.argsort(counts, kind="stable")] = np.arange(LEVELS + 1)
        self.rank[:LEAST_LEVEL] = LEVELS + 1

    def _features(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Places at which feature windows end, in order."""
        n, ends = len(text), starts + sizes
        rank = self.rank[entropy_levels(text)]
        # The least rank of 64 windows from each place on, the leftmost if several have it.
        best = (rank << 40) | np.arange(n)
        for width in (1, 2, 4, 8, 16, 32):
            best[:-width] = np.minimum(best[:-width], best[width:])
        long = sizes >= SHORT_BYTES
        asked = _between(n, starts[long] + WINDOW - 1, ends[long] - WINDOW + 1)
        votes = np.bincount(best[asked] & ((1 << 40) - 1), minlength=n)
        return np.flatnonzero(((votes >= LEAST_VOTES) & (rank <= LEVELS)) | _between(n, starts[~long], ends[~long]))

    def _chunk(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        text, starts = _padded(data, offsets)
        if not len(data):
            return [np.zeros((0, FILTER_BITS // 8), np.uint8)] * len(starts)
        at = self._features(text, starts, np.diff(offsets))
        windows = np.lib.stride_tricks.sliding_window_view(text, WINDOW)[at - WINDOW + 1]
        hashes = np.ascontiguousarray(windows).view("<u8") @ _MULTIPLIERS
        owner = np.searchsorted(starts, at, "right") - 1
        # A window that occurs again in its text adds nothing.
        _, first = np.unique(hashes[:, 0] ^ mix(owner.astype(np.uint64)), return_index=True)
        first.sort()
        owner, hashes = owner[first], hashes[first]
        begin = np.searchsorted(owner, np.arange(len(starts) + 1))
        filters = -(-np.diff(begin) // FILTER_FEATURES)
        last = np.cumsum(filters)
        row = (last - filters)[owner] + (np.arange(len(owner)) - begin[owner]) // FILTER_FEATURES
        bits = np.zeros((int(last[-1]), FILTER_BITS), np.uint8)
        bits[row[:, None], hashes >> np.uint64(64 - 11)] = 1
        return np.split(np.packbits(bits, axis=1), last[:-1])

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """A text's filters, one row each; a text without bytes has none."""
        return [x for _, data, offsets in text_chunks(texts, CHUNK) for x in self._chunk(data, offsets)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much of the smaller fingerprint is in the other, from 0 to 1; 1 for equal ones.

    Each filter of the smaller one is set against the other's most similar one.
    Shared bits count from three deviations above what chance gives for two
    filters as full as these. An empty fingerprint is like empty ones only.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    size_a, size_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    if (len(a), size_a.sum()) > (len(b), size_b.sum()):
        a, b, size_a, size_b = b, a, size_b, size_a
    total = 0.0
    for filter_, size in zip(a, size_a):
        shared = np.bitwise_count(filter_ & b).sum(axis=1, dtype=np.int64)
        chance = size * size_b / FILTER_BITS
        chance += 3 * np.sqrt(chance * (1 - size / FILTER_BITS) * (1 - size_b / FILTER_BITS))
        most = np.minimum(size, size_b)
        score = np.where(most > chance, (shared - chance) / np.maximum(most - chance, 1e-9), shared == most)
        total += size * min(max(float(score.max()), 0.0), 1.0)
    return total / float(size_a.sum())


def fingerprint_documents(docs: DataFrame, counts: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, fingerprint) of every whole text: the bytes of its filters, 256 each.

    A null or empty text has an empty fingerprint, equal texts have equal ones.
    Repeated rows and null ids are kept as they are, other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Fingerprinter(counts)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                keys, texts = batch.slice(at, 500).columns
                yield pa.RecordBatch.from_arrays([keys, pa.array([x.tobytes() for x in make(texts)], pa.binary())],
                                                 names=["doc_id", "fingerprint"])

    return docs.selectExpr(f"cast({id_col} as bigint) doc_id", f"{text_col} text").mapInArrow(
        run, "doc_id long, fingerprint binary")


def with_followers(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) out in ranges of ids, each followed by the first document of the next range.

    Adds ``range`` and ``guest`` (whether the row only follows the range), and
    sorts each partition by range with guests last. The last range is followed
    by the first document of all. Every text is moved once; only one id per
    range reaches the driver.
    """
    spark = docs.sparkSession
    n = max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    cuts = sorted(set(docs.select(place.alias("p")).where("p > double('-inf')").approxQuantile(
        "p", [i / n for i in range(1, n)], 1 / (4 * n))))
    ranges = Bucketizer(splits=[float("-inf"), *(cuts or [0.0]), float("inf")], inputCol="_place", outputCol="_range")
    dealt = ranges.transform(docs.select("doc_id", "text", place.alias("_place"))).withColumn("range", F.col("_range").cast("int"))
    firsts = dealt.groupBy("range").agg(F.min("_place").alias("_first")).orderBy("range").collect()
    before = {row["range"]: firsts[i - 1]["range"] for i, row in enumerate(firsts)}
    # One row per range, so no more than there are shuffle partitions.
    first = F.broadcast(spark.createDataFrame([(r["range"], r["_first"], before[r["range"]]) for r in firsts],
                                              "range int, _first double, _before int"))
    home = F.struct("range", F.lit(False).alias("guest"))
    guest = F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest"))
    return (dealt.join(first, "range")
            .select("doc_id", "text", F.explode(F.when(F.col("_place") == F.col("_first"), F.array(home, guest))
                                                .otherwise(F.array(home))).alias("to"))
            .select("to.range", "to.guest", "doc_id", "text")
            .repartition(n, "range").sortWithinPartitions("range", "guest", "doc_id", "text"))


def edit_resistance(docs: DataFrame, counts: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints know an edited text again, and tell a document from another one.

    An edited text has its last quarter of characters (rounded down) replaced by
    the first as many of the next document, by rising id; the first document
    follows the last. Returns per row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (hexadecimal), ``near_edited`` and
    ``near_next`` (see ``likeness``). Null texts count as empty, null ids come
    first, rows with one id are ordered by text, other columns are ignored and
    an empty table gives no rows. A task holds about a megabyte of texts, or
    two texts if these are longer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Fingerprinter(counts)
        keys: list[int | None] = []
        texts: list[str] = []
        held, current, followed = 0, None, False

        def flush() -> pa.RecordBatch:
            quarter = [len(t) // 4 for t in texts[:-1]]
            edited = [t[:len(t) - q] + after[:q] for t, after, q in zip(texts, texts[1:], quarter)]
            own, changed = make(pa.array(texts, pa.large_string())), make(pa.array(edited, pa.large_string()))
            return pa.RecordBatch.from_arrays([
                pa.array(keys[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([x.tobytes().hex() for x in own[:-1]], pa.string()),
                pa.array([x.tobytes().hex() for x in changed], pa.string()),
                pa.array([likeness(x, y) for x, y in zip(own, changed)], pa.float64()),
                pa.array([likeness(x, y) for x, y in zip(own, own[1:])], pa.float64())],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for range_, guest, key, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    if range_ != current:
                        current, followed = range_, False
                        keys, texts, held = [], [], 0
                    if followed:  # rows with the id of the first guest
                        continue
                    keys.append(key)
                    texts.append(text)
                    held += len(text)
                    followed = guest
                    if guest or held > 1 << 20 and len(texts) > 1:
                        yield flush()
                        keys, texts, held = keys[-1:], texts[-1:], len(texts[-1])

    rows = docs.selectExpr(f"cast({id_col} as bigint) doc_id", f"coalesce({text_col}, '') text")
    return with_followers(rows).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
