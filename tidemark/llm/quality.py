"""Quality scores of texts from document statistics, with random features and ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.wordhash import Shingler, mix, text_chunks

FEATURES = 256
#: Bins of raw scores for the calibration, from -0.5 to 1.5.
BINS = 2000


def _byte_classes() -> np.ndarray:
    """Rows of 0 and 1 per byte: upper case, lower case, digit, sentence mark, other mark, line end, non-ASCII."""
    b = np.arange(256)
    ascii_mark = (b > 32) & (b < 127) & ~np.isin(b, [*range(48, 58), *range(65, 91), *range(97, 123)])
    sentence = np.isin(b, [ord(c) for c in ".,;:?'\"-()"])
    return np.stack([(b >= 65) & (b < 91), (b >= 97) & (b < 123), (b >= 48) & (b < 58), ascii_mark & sentence,
                     ascii_mark & ~sentence, b == 10, b >= 128])


def statistics(column: pa.Array, shingler: Shingler) -> np.ndarray:
    """A row of numbers per text: sizes, kinds of characters, and how words vary and repeat."""
    out = []
    classes = _byte_classes()
    for _, data, offsets in text_chunks(column):
        found = shingler.words(data, offsets)
        n_bytes, n_words = np.diff(offsets), np.diff(found.first)
        text = np.repeat(np.arange(len(n_words)), n_words)
        per = lambda x, where=text: np.bincount(where, x, len(n_words)) / np.maximum(n_words, 1)
        counts = np.zeros((len(classes), len(n_words)))
        for i, kind in enumerate(classes):
            total = np.concatenate([[0], np.cumsum(kind[data])])
            counts[i] = total[offsets[1:]] - total[offsets[:-1]]
        length = (found.ends - found.starts).astype(float)
        mean = per(length)
        # Words of a text in hash order: runs of equal hashes are one word's occurrences.
        order = np.lexsort((found.hashes, text))
        h, t = found.hashes[order], text[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
        run = np.diff(np.append(np.flatnonzero(new), len(h)))
        top = np.zeros(len(n_words))
        np.maximum.at(top, t[new], run)
        same = np.zeros(len(h), bool)
        same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
        last = data[found.ends - 1] if len(h) else np.zeros(0, np.uint8)
        odd_end = np.isin(last, np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8))
        size = np.maximum(n_bytes, 1)
        out.append(np.column_stack([
            np.log1p(n_words), np.log1p(mean), np.sqrt(np.maximum(per(length * length) - mean * mean, 0)) / np.maximum(mean, 1),
            *(np.sqrt(counts / size)), np.sqrt(per(odd_end)), np.sqrt(per(same)), np.sqrt(per((length == 1).astype(float))),
            per(new[np.argsort(order)].astype(float)) if len(h) else np.zeros(len(n_words)),
            np.sqrt(top / np.maximum(n_words, 1))]))
    return np.concatenate(out) if out else np.zeros((0, 15))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, stats) of every document; see ``statistics``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            stats = statistics(batch.column(1), shingler)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(np.arange(len(stats) + 1) * stats.shape[1], pa.int32()), pa.array(stats.ravel()))],
                names=["doc_id", "stats"])

    return docs.selectExpr(f"cast({id_col} as bigint) doc_id", f"{text_col} text").mapInArrow(
        measure, "doc_id long, stats array<double>")


class QualityModel(NamedTuple):
    """What a score needs: scaling, random directions and phases, weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_x: np.ndarray
    curve_y: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features: their products approximate a Gaussian kernel of the scaled statistics."""
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.column_stack([np.ones(len(z)), z, np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.curve_x, self.curve_y)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(x: np.ndarray, count: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve that fits the share of positives best: pools neighbours that fall."""
    pools: list[list[float]] = []
    for at, n, p in zip(x, count, positive):
        pools.append([at * n, n, p])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([a / n for a, n, _ in pools]), np.array([p / n for _, n, p in pools])


def fit_quality(stats: DataFrame, labels: DataFrame, width: float = 4.0, ridge: float = 1.0, seed: int = 11) -> QualityModel:
    """Fit a model to ``labels`` (doc_id, label 0 or 1) over ``stats`` (doc_id, stats).

    Every partition sums its rows' normal equations and Spark adds the parts,
    so the driver solves one small system whatever the number of rows. A fifth
    of the rows, chosen by id, is kept for the calibration. Rows without a label
    take no part; without any, all scores are one half.
    """
    rows = stored(stats.join(labels.where("label is not null and doc_id is not null").select(
        "doc_id", F.col("label").cast("double").alias("label")), "doc_id").select(
        "stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrate")), "quality-labels")
    moments = rows.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).orderBy("i").collect()
    rng = np.random.default_rng(seed)
    d = max(len(moments), 1)
    model = QualityModel(np.array([r["mean"] for r in moments] or [0.0]), np.array([max(r["sd"], 1e-3) for r in moments] or [1.0]),
                         rng.normal(size=(d, FEATURES)) / width, rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(1), np.array([0.0]), np.array([0.5]))
    if not moments:
        return model._replace(mean=np.zeros(1), weights=np.zeros(0))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total = total + x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(total)), total.shape[1])), pa.array(np.tile(np.arange(total.shape[1]), len(total))),
                 pa.array(total.ravel())], names=["i", "j", "value"])

    cells = rows.where("not calibrate").select("stats", "label").mapInArrow(equations, "i long, j long, value double").groupBy(
        "i", "j").agg(F.sum("value").alias("value")).toPandas()
    n = 1 + d + FEATURES
    system = np.zeros((n, n + 1))
    system[cells["i"], cells["j"]] = cells["value"]
    penalty = np.full(n, ridge)
    penalty[0] = 1e-6
    model = model._replace(weights=np.linalg.solve(system[:, :n] + np.diag(penalty), system[:, n]))

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.clip((model.raw(_matrix(batch.column(0))) + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], names=["bin", "label"])

    curve = rows.where("calibrate").select("stats", "label").mapInArrow(bins, "bin long, label double").groupBy("bin").agg(
        F.count("*").alias("n"), F.sum("label").alias("positive")).orderBy("bin").toPandas()
    if len(curve):
        x, y = isotonic((curve["bin"].to_numpy() + 0.5) * 2 / BINS - 0.5, curve["n"].to_numpy(float), curve["positive"].to_numpy())
        model = model._replace(curve_x=np.concatenate([[min(x[0], 0) - 1], x, [max(x[-1], 1) + 1]]),
                               curve_y=np.concatenate([[y[0] * 0.5], y, [(1 + y[-1]) / 2]]))
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Rows (doc_id, score): the calibrated share of good texts among those like it, from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, 1))
            result = model.score(rows) if len(model.weights) else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(result)], names=["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(score, "doc_id long, score double")


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` with a model fitted to ``labels`` (doc_id, label).

    Returns (doc_id, score), a row per document. Null and empty texts are scored
    by their statistics, which are zero; repeated rows and null ids are scored
    like others, other columns are ignored, and an empty table gives no rows.
    """
    stats = stored(document_statistics(docs), "document-statistics")
    return score_quality(stats, fit_quality(stats, labels))


def keep_good(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            stats = statistics(batch.column(at), shingler)
            good = model.score(stats) if len(model.weights) else np.full(len(stats), 0.5)
            yield batch.filter(pa.array(good >= least))

    return docs.mapInArrow(keep, docs.schema)
