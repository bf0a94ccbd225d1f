import random
from collections import Counter

import pytest

from tidemark.llm import repeats
from tidemark.llm.repeats import remove_repeats


def brute_force(texts, length=200):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((sum(gone), b"".join(bytes([b]) for b, g in zip(d, gone) if not g)))
    return out


def texts():
    """Made-up texts with shared passages, edits near their ends, periodic runs and copies."""
    rng = random.Random(8)
    word = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(80)]
    prose = lambda n: " ".join(rng.choice(word) for _ in range(n))
    passages = [prose(n) for n in (30, 50, 50, 90, 200)]
    out = [None, "", "short", "a" * 200, "b" * 201, "c" * 700, "xyz" * 200, prose(60), prose(60)]
    for i in range(50):
        own = prose(rng.randint(0, 80)) + rng.choice(passages) + prose(rng.randint(0, 80)) + rng.choice(passages)
        for _ in range(i % 5):
            at = rng.randrange(len(own))
            own = own[:at] + "#" + own[at + 1:]
        out.append(own)
    return out + out[7:12] + [out[7]]


@pytest.mark.parametrize("cell, slab", [(20_000, 4 << 20), (3, 2000)])
def test_equals_brute_force(spark, monkeypatch, cell, slab):
    monkeypatch.setattr(repeats, "CELL_CONTEXTS", cell)
    monkeypatch.setattr(repeats, "SLAB", slab)
    rows = texts()
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, key int").repartition(5)
    got = {r.doc_id: (sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in remove_repeats(df).collect()}
    want = dict(enumerate(brute_force(rows)))
    assert sum(n for n, _ in want.values()) > 1000
    assert got == want


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
