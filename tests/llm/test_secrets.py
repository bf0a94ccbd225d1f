import math
import random
import re
import time

from pyspark.sql import functions as F

from tidemark.llm.secrets import WINDOW, find_secrets, joined, redact

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known(text):
    out = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(out)]


def entropy(s):
    return -sum(s.count(c) / len(s) * math.log2(s.count(c) / len(s)) for c in set(s))


# All credentials here are made up for the test.
TEXTS = [None, "", "plain words only", "\U0001f600 password=abc123 é token = \"a1b2c3d4e5f60718293a4b5c6d7e8f90\"",
         "token=token:abcdefgh secret: x", "API_KEY:'zz.zz-zz' apikey=aaaaaa passwd==abcdefg", "AKIA" + "Z" * 16 + "a AKIAAKIA",
         "AKIA" + "Q7" * 12, "f" * 23 + " " + "0" * 24 + "g" + "ab" * 20, "token=" + "d" * 30,
         "id 123e4567-e89b-42d3-a456-426614174000 end", "key aZ3kQ9xB7mN2pL5vR8tY1wE4 end",
         "tionerandationeringthandthe4 x", "aZ3kQ9EXAMPLExB7mN2pL5vR8 end"]


def test_known_forms_equal_plain_search(spark):
    rng = random.Random(3)
    parts = ["token", "=", ":", " ", "secret", "AKIA", "ABCD1234", "0a1b2c3d", "é", "\U0001f511", "'", "api_key", "x.y", "\n"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(60)) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_secrets(df).select("doc_id", joined(F.col("secrets")).alias("s")).collect():
        found = [x for x in row.s.split(",") if x and not x.startswith("entropy")]
        assert found == known(texts[row.doc_id] or ""), texts[row.doc_id]


def test_dense_strings_are_added(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    spans = {r.doc_id: [x for x in r.secrets if x.kind == "entropy"] for r in find_secrets(df).collect()}
    assert [(x.start, x.end) for x in spans[11]] == [(4, 28)]
    assert entropy(TEXTS[11][4:4 + WINDOW]) >= 3.75
    assert not spans[10] and not spans[12] and not spans[13] and not spans[2]


def dense_by_counting(text):
    """Dense stretches beside known forms, each window counted anew."""
    chars = list(text)
    for span in known(text):
        _, a, b = span.split(":")
        chars[int(a):int(b)] = " " * (int(b) - int(a))
    out = []
    for m in re.finditer(r"[A-Za-z0-9+/_-]{20,}", "".join(chars)):
        x = m[0]
        if any(re.fullmatch(p, x) for p in (r"[^0-9]*", r"[^A-Za-z]*", UUID, r"[A-Za-z0-9+/]{30}EXAMPLEKEY")):
            continue
        least = 3.0 if re.fullmatch("[0-9A-Fa-f]*", x) else 3.75
        windows = [i for i in range(len(x) - WINDOW + 1) if entropy(x[i:i + WINDOW]) >= least - 1e-9
                   and not re.search(r"(?i:example)|(.)\1{7,}", x[i:i + WINDOW])]
        if windows:
            out.append((m.start() + windows[0], m.start() + windows[-1] + WINDOW))
    return out


UUID = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def test_dense_stretches_equal_counting(spark):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
    parts = [lambda: "".join(rng.choices(letters, k=rng.randrange(5, 60))), lambda: "a1" * rng.randrange(12), lambda: "AKIA" + "Z9Y8" * 5,
             lambda: "token=abcdef99", lambda: " ", lambda: "é", lambda: "".join(rng.choices("0123456789ABCDEF", k=30)), lambda: "example",
             lambda: "x" * 9, lambda: "".join(rng.choices("0123456789abcdef", k=25))]
    texts = ["".join(rng.choice(parts)() for _ in range(8)) for _ in range(300)]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    found = {r.doc_id: [(x.start, x.end) for x in r.secrets if x.kind == "entropy"] for r in find_secrets(df).collect()}
    assert sum(map(len, found.values())) > 100
    for i, text in enumerate(texts):
        assert found[i] == dense_by_counting(text), text


def test_secrets_beside_known_forms_and_in_very_long_strings(spark):
    # All credentials here are made up for the test.
    rng = random.Random(4)
    secret = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    blob = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1_000_000))
    df = spark.createDataFrame([(1, "AKIA" + "Q7" * 8 + "/" + secret), (2, "see " + blob)], "doc_id long, text string")
    began = time.monotonic()
    out = {r.doc_id: r.t for r in find_secrets(df).select("doc_id", redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert secret[1:] not in out[1] and "AKIA" not in out[1]
    assert len(out[2]) < 200
    assert time.monotonic() - began < 120


def test_empty_table_and_repeated_rows(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, TEXTS[9]), (None, TEXTS[9])], "doc_id long, text string")
    assert [len(r.secrets) for r in find_secrets(rows).collect()] == [2, 2]


def test_redaction(spark):
    df = spark.createDataFrame([(1, TEXTS[3]), (2, TEXTS[2]), (3, "")], "doc_id long, text string")
    out = {r.doc_id: r.t for r in find_secrets(df).select("doc_id", redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert out == {1: "\U0001f600 [secret] é [secret]\"", 2: TEXTS[2], 3: ""}


def test_harmless_parts_do_not_hide_secrets(spark):
    # All credentials here are made up for the test.
    key = "aZ3kQ9xB7mN2pL5vR8tY1wE4"
    texts = ["A" * 21 + key, key + "=" * 3 + " " + key + "A" * 8 + key, "example-team/" + key, "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
             "A1" + "x" * 30, "123e4567-e89b-42d3-a456-426614174000"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.t for r in find_secrets(df).select("doc_id", redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert all("[secret]" in out[i] and key[:20] not in out[i] and key[-20:] not in out[i] for i in range(3))
    assert [out[i] for i in range(3, 6)] == texts[3:]
