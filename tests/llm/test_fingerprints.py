import hashlib

import numpy as np
import pyarrow as pa

from tidemark.llm import fingerprints
from tidemark.llm.fingerprints import Fingerprinter, edit_resistance, fingerprint_documents, level_counts, likeness


def made_up_texts(n, seed=5):
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 10))) for _ in range(3000)]
    return [" ".join(rng.choice(words, int(rng.integers(1, 900)))) for _ in range(n)]


def test_levels_are_window_entropies():
    data = np.frombuffer((" ".join(made_up_texts(3)) + "-" * 100).encode(), np.uint8)
    got = fingerprints.entropy_levels(data)
    for end in [63, 64, 500, len(data) - 60, len(data) - 1]:
        share = np.bincount(data[end - 63:end + 1]) / 64
        share = share[share > 0]
        entropy = -(share * np.log2(share)).sum()
        assert abs(got[end] - entropy * 128) <= 1


def test_knows_edited_texts_and_tells_others_apart(spark):
    texts = made_up_texts(120) + [None, "", "a", "ab c", "ü" * 9, "x" * 5000, made_up_texts(1, 9)[0] * 40, "twice the same", "twice the same"]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(None, "no id"), (6, texts[2]), (6, "another text with this id")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, range int").repartition(5)
    counts = level_counts(df)
    got = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in edit_resistance(df, counts).collect()}
    ordered = sorted(((k, t or "") for k, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    make = Fingerprinter(counts)
    assert len(got) == len(rows)
    for (key, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        q = len(text) // 4
        edited = text[:len(text) - q] + after[:q]
        row = got[key, len(text), hashlib.sha256(edited.encode()).hexdigest()]
        own, changed, other = make(pa.array([text, edited, after]))
        assert (row.fingerprint, row.edited_fingerprint) == (own.tobytes().hex(), changed.tobytes().hex())
        assert (row.near_edited, row.near_next) == (likeness(own, changed), likeness(own, other))
        if 30 < len(text) and len(set(text)) > 9:
            assert row.near_edited > 0.4
            assert row.near_next < 0.3 or text in after or after in text
    plain = {(r.doc_id, bytes(r.fingerprint).hex()) for r in fingerprint_documents(df, counts).collect()}
    assert plain == {(r.doc_id, r.fingerprint) for r in got.values()}


def test_equal_texts_have_equal_fingerprints_wherever_they_stand():
    texts = made_up_texts(200)
    make = Fingerprinter(np.arange(fingerprints.LEVELS + 1)[::-1].copy())
    one = make(pa.array([texts[7]]))[0]
    assert (make(pa.array(texts))[7] == one).all()
    assert likeness(one, one) == 1.0
    assert likeness(one, one[:0]) == 0.0


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert edit_resistance(df, level_counts(df)).count() == 0
