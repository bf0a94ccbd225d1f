import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.fill_middle import (ArrayContainer, BitmapContainer, BoundarySet, RunContainer, fill_in_middle,
                                      restored)

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(key, text, units):
    """The same cuts by joining lists of units."""
    text = text or ""
    parts = TOKEN.findall(text) if units == "word" else list(text)
    digits = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(parts), "plain", None, None, text
    a, b = sorted((h[0] % (len(parts) + 1), h[1] % (len(parts) + 1)))
    p, m, s = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if h[3] % 100 < 80:
        return len(parts), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(parts), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["word", "character"])
def test_cuts_like_joined_units_and_restores_exactly(spark, unit):
    rng = np.random.default_rng(1)
    pieces = ["one", " ", "\n", "\t ", "zwölf", "😀", " ", "<P", "<", ">", "S>", " word", "\x1c", "\x00"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 30))) for _ in range(200)]
    texts += [None, "", " ", " \n", "a", " a ", "text with <M> in it", "longer " * 40_000, "é " * 70_000 + " ", "same", "same"]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, "no id at all")]
    # A column named like one of the result's must not matter.
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, output string")
    cut = fill_in_middle(df, unit=unit)
    got = cut.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = sorted(((k, *expected(k, t, unit), t or "") for k, t in rows), key=key)
    assert sorted((tuple(r) for r in got), key=key) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_selects_from_every_kind_of_container():
    rng = np.random.default_rng(2)
    few = np.sort(rng.choice(1 << 16, 300, replace=False))
    many = np.sort(rng.choice(1 << 16, 30_000, replace=False)) + (1 << 16)
    runs = np.concatenate([np.arange(5, 9000), np.arange(9100, 60_000)]) + (5 << 16)
    offsets = np.concatenate([few, many, runs])
    found = BoundarySet(offsets)
    assert [type(c) for c in found.containers] == [ArrayContainer, BitmapContainer, RunContainer]
    assert len(found) == len(offsets)
    for k in [0, 299, 300, 30_299, 30_300, len(offsets) - 1, *rng.integers(0, len(offsets), 500)]:
        assert found.select(int(k)) == offsets[k]


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
