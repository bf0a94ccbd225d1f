import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.quality import isotonic, rate_documents


def test_isotonic_pools_falling_shares():
    x, y = isotonic(np.array([0.0, 1, 2, 3]), np.array([1.0, 1, 2, 1]), np.array([0.0, 1, 0, 1]))
    assert y.tolist() == [0, 1 / 3, 1] and x.tolist() == [0, 5 / 3, 3]


def test_junk_is_told_from_prose_it_was_not_fitted_to(spark):
    rng = random.Random(4)
    word = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(500)]
    rows = [(-1, None, None), (-2, "", None)]
    for i in range(600):
        own = [rng.choice(word) for _ in range(rng.randint(20, 200))]
        junk = i % 3 == 0
        if junk:
            own = [w.upper() + "!!" for w in own] if i % 2 else [w for w in own[:9] for _ in range(9)]
        rows.append((i, " ".join(own), int(not junk)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3)
    scores = {r.doc_id: r.score for r in rate_documents(df, df.where("doc_id % 4 <> 0").select("doc_id", "label")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i], label) for i, _, label in rows if i >= 0 and i % 4 == 0]
    assert sum((s >= 0.5) == label for s, label in held) >= 0.97 * len(held)


def test_without_rows_or_labels(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = df.select("doc_id", F.lit(1).alias("label")).limit(0)
    assert [r.score for r in rate_documents(df, none).collect()] == [0.5]
    assert rate_documents(df.limit(0), none).count() == 0
