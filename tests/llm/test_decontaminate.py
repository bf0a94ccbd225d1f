import random

from tidemark.llm import decontaminate
from tidemark.llm.decontaminate import find_leaks


def shingles(words):
    return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))]


def best(words, item):
    """Best weighted similarity of any window of the item's length, by trying all."""
    want, top = shingles(item), 0.0
    for i in range(max(1, len(words) - len(item) + 1)):
        have = shingles(words[i:i + len(item)])
        common = sum(min(have.count(s), want.count(s)) for s in set(have))
        top = max(top, common / (len(have) + len(want) - common))
    return top


def test_equals_trying_all_windows(spark, monkeypatch):
    rng = random.Random(2)
    word = [f"v{i}" for i in range(300)]
    items = [[rng.choice(word) for _ in range(rng.randint(15, 60))] for _ in range(12)]
    docs = []
    for i in range(60):
        own = [rng.choice(word) for _ in range(rng.choice([0, 40, 200]))]
        leak = list(items[i % 12])
        for _ in range(i % 4):
            leak[rng.randrange(len(leak))] = "changed"
        at = rng.randint(0, len(own))
        docs.append(own[:at] + (leak if i % 5 else []) + own[at:])
    d = spark.createDataFrame([(i, " ".join(w).upper() + ".", 0) for i, w in enumerate(docs)] + [(None, None, 0), (900, "", 0)],
                              "doc_id long, text string, item_id int")
    b = spark.createDataFrame([(i, ", ".join(w)) for i, w in enumerate(items)] + [(70, None), (71, "")], "item_id long, text string")
    want = {(i, j) for i, w in enumerate(docs) for j, item in enumerate(items) if w and best(w, item) >= 0.8}
    assert len(want) > 10
    assert {(r.doc_id, r.item_id) for r in find_leaks(d, b).collect()} == want
    monkeypatch.setattr(decontaminate, "BROADCAST_SHINGLES", 0)
    assert {(r.doc_id, r.item_id) for r in find_leaks(d, b).collect()} == want
    assert find_leaks(d, b.limit(0)).count() == 0 and find_leaks(d.limit(0), b).count() == 0


def test_parts_in_another_order(spark):
    word = [f"w{i}" for i in range(60)]
    context, question, other = word[:50], word[50:], [f"o{i}" for i in range(80)]
    docs = [question + context, other + question + context, question + context + other, other + question + context + other,
            context[30:] + question + context[:30]]
    d = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)] + [(None, " ".join(docs[3]))], "doc_id long, text string")
    b = spark.createDataFrame([(7, " ".join(word))], "item_id long, text string")
    got = {r.doc_id: r.similarity for r in find_leaks(d, b).collect()}
    want = {i: best(w, word) for i, w in enumerate(docs)}
    assert all(s >= 0.8 for s in want.values())
    assert got == want | {None: want[3]}
