"""Passages of benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

WIDTH = 5
BITS = 64
#: Fingerprints of passages this similar differ in about 10 of 64 bits, and in more than this once in thousands.
RADIUS = 20
#: Largest number of benchmark shingles that is sent to every task; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; fewer words make one shingle, none make none."""
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.get(F.transform(F.filter(F.array(words), lambda w: F.size(w) > 0), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (WIDTH - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, F.lit(WIDTH))))), 0)


def _fingerprint(hashes: Column) -> Column:
    """SimHash: each bit is what most shingles have there."""
    def bit(total: Column, b: Column) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.when(
            F.call_function("getbit", h, b) == 1, 1).otherwise(-1))
        return F.when(votes > 0, total.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(total)

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), bit)


def _blocks(fingerprint: Column) -> Column:
    """Cut a fingerprint into one block more than the radius: within it, one at least is equal."""
    cuts = [round(i * BITS / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("value")) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))])


def _similarity(x: Column, y: Column) -> Column:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    def count(of: Column, value: Column) -> Column:
        return F.size(F.filter(of, lambda h: h == value))

    common = F.aggregate(F.array_intersect(x, y), F.lit(0), lambda n, h: n + F.least(count(x, h), count(y, h)))
    return common / (F.size(x) + F.size(y) - common)


def _starts(shared: Column, size: Column, n: Column, similarity: float) -> Column:
    """Where windows of ``n`` shingles begin that share enough with items, given the sorted places of shared shingles.

    A window that shares only what the one before it shares too is left out: it is no more similar to any item.
    """
    last = F.greatest(size - n, F.lit(0))
    need = F.greatest(F.ceil((F.least(size, n) + n) * (similarity / (1 + similarity)) - 1e-6), F.lit(1)).cast("int")

    def best(at: Column, i: Column) -> Column:
        new = F.exists(F.slice(shared, i + need, n - need + 1), lambda x: (x >= F.get(shared, i - 1) + n) & (x < at + n))
        return (at < last) & (F.get(shared, i + need - 1) < at + n) & ((i == 0) | new)

    inner = F.filter(shared, best)
    return F.concat(inner, F.when(F.get(shared, F.size(shared) - need) >= last, F.array(last)).otherwise(
        F.array().cast("array<int>")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Documents that contain a passage like a benchmark item.

    Returns a row per document and item: ``doc_id``, ``item_id``, ``position``
    (the passage's first word, from 0) and ``similarity``, the weighted Jaccard
    similarity of five-word shingles of the item and the document's best window
    of as many words; at least ``similarity``. Case and ASCII punctuation don't
    matter. Null and empty texts and items match nothing, repeated rows count
    once, rows with null ids are compared like others, and other columns are
    ignored. An item of fewer than five words is found only where it is a
    document's whole text.

    A window that similar shares most of its shingles with the item. Moving it
    right to its first shared one loses none, so windows begin at each shared
    shingle, wherever the item has it, or end with the document; those with too
    few shared ones get no fingerprint. SimHash fingerprints of windows and
    items meet by equal blocks, which loses none within the radius, and the
    exact similarity decides.
    """
    items = benchmark.select("item_id", _shingles(F.col("text")).alias("item")).where("item is not null").distinct()
    places = (items.select(F.size("item").alias("n"), F.explode("item").alias("shingle"))
              .groupBy("shingle").agg(F.collect_set("n").alias("sizes")))
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(text_col)).alias("key"),
                        F.col(text_col).alias("text"))
    starts = stored(texts.select("doc_id", "key", _shingles(F.col("text")).alias("all"))
                    .select("doc_id", "key", F.size("all").alias("size"), F.posexplode("all").alias("pos", "shingle"))
                    .join(places, "shingle").select("doc_id", "key", "size", "pos", F.explode("sizes").alias("n"))
                    .groupBy("doc_id", "key", "size", "n").agg(F.sort_array(F.collect_set("pos")).alias("shared"))
                    .select(F.col("doc_id").alias("id"), F.col("key").alias("of"), "n",
                            F.explode(_starts(F.col("shared"), F.col("size"), F.col("n"), similarity)).alias("position"))
                    .groupBy("id", "of").agg(F.collect_list(F.struct("n", "position")).alias("places")), "leak-places")
    windows = (texts.join(starts, (F.col("key") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")))
               .select("doc_id", _shingles(F.col("text")).alias("all"), "places")
               .select("doc_id", "all", F.explode("places").alias("p"))
               .select("doc_id", "p.n", "p.position", F.slice("all", F.col("p.position") + 1, F.col("p.n")).alias("window")))
    marked = windows.withColumn("print", _fingerprint(F.col("window")))
    known = items.select("item_id", "item", F.size("item").alias("n"), _fingerprint(F.col("item")).alias("item_print"))
    met = (marked.select("*", F.explode(_blocks(F.col("print"))).alias("b"))
           .join(known.select("*", F.explode(_blocks(F.col("item_print"))).alias("b")), ["n", "b"])
           .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    return (met.withColumn("similarity", _similarity(F.col("window"), F.col("item")))
            .where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("position")).alias("before"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("position"), "best.similarity"))
