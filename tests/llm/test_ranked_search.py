import math
import random
import re
from collections import Counter

from shelfwatch.llm import ranked_search as R


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in found]


def full_search(docs, items, k):
    """Every document scored for every item."""
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, length = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 100 - 50 + 50 * sum(bag.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(terms(text)) if bag[t])
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_ranks_like_a_full_search(spark, monkeypatch):
    rnd = random.Random(4)
    words = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(3000)] + ["É", "é", "Straße", "x_y", "A-b", "日本語", "\x85odd"]
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(words) for _ in range(n))
    docs = [(i, text(rnd.choice([1, 5, 30, 200]))) for i in range(600)]
    docs += [(1000 + i, docs[3][1].upper()) for i in range(80)] + [(2000, None), (2001, ""), (2002, "?!"), (None, "w1"), (2003, "w1 " * 20000)]
    items = [(i, text(12)) for i in range(15)] + [(100, None), (101, "-"), (102, "nowhere"), (103, "w1"), (104, docs[3][1])]
    monkeypatch.setattr(R, "DOCUMENTS", 150)  # several shards a task
    monkeypatch.setattr(R, "BLOCK", 4)
    monkeypatch.setattr(R, "ITEMS", 8)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    got = [tuple(r) for r in R.search(frame, spark.createDataFrame(items + [(None, "w1")], "item_id long, text string"), k=20).collect()]
    assert len(set(got)) == len(got)
    assert set(got) == full_search(docs, items, 20)


def test_skips_only_below_the_bound():
    import numpy as np

    rng = np.random.default_rng(5)
    weights = (rng.random((2000, 12)) < 0.3) * rng.integers(1, 1000, (2000, 12))
    shard = R.Shard(np.arange(2000), weights.astype(np.int32))
    for _ in range(20):
        own = np.sort(rng.choice(12, 4, replace=False))
        factors = rng.integers(0, 50, 4).astype(float)
        scores, ids = shard.search(own, factors, 10, (np.zeros(0), np.zeros(0, np.int64)))
        full = weights[:, own] @ factors
        want = [i for i in np.lexsort((np.arange(2000), -full))[:10] if full[i] > 0]
        assert list(ids) == want and list(scores) == [full[i] for i in want]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert R.search(none, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert R.search(spark.createDataFrame([(1, "a")], none.schema), spark.createDataFrame([], "item_id long, text string")).count() == 0
