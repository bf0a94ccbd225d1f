import random

from tidemark.llm.ngram_join import similar_groups


def brute_force(rows, percent=80):
    def shingles(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            low = low.replace(c, " ")
        w = [x for x in low.split(" ") if x]
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, s in sets:
        for b, t in sets:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets}


def texts(seed=5):
    """Made-up texts: near copies at all distances, shared passages, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    out = ["", None, " \n", "one", "One", "one two", "a b c d e", "A b\tc  d e", "a b c d f", "É x y z", "é x y z"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 20, 60, 150, 400]))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits * len(base) // 100 + (edits > 0)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
        out.append(" ".join(base + passage))
    return [(i * 3, t) for i, t in enumerate(out)]


def test_equals_brute_force(spark):
    rows = texts()
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df).collect()}
    assert got == brute_force(rows)


def test_large_groups_are_dealt_to_cells(spark, monkeypatch):
    from tidemark.llm import ngram_join

    monkeypatch.setattr(ngram_join, "CELL_MEMBERS", 3)
    rows = texts(9)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(df).collect() == []
