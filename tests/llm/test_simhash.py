"""SimHash groups against plain pairwise comparison."""

import random

import numpy as np
import xxhash

from shelfwatch.llm import simhash
from shelfwatch.llm.components import components


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """The smallest node reachable from each."""
    out = {}
    for node in sorted(nodes):
        if node in out:
            continue
        todo = [node]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = node
                todo += [y for y in nodes if y not in out and linked(x, y)]
    return out


def test_every_close_pair_meets_at_an_anchor():
    rng = random.Random(3)
    for distance in (0, 1, 2, 3, 4, 7, 12):
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), distance):
                b ^= 1 << bit
            row, anchor, lives = simhash.meeting_points(np.array([a, b], np.uint64), distance)
            for x, y in ((0, 1), (1, 0)):
                assert set(anchor[(row == x) & lives]) & set(anchor[(row == y) & ~lives])


def test_groups_match_plain_comparison(spark):
    rng = random.Random(4)
    words = ["w%d" % i for i in range(200)] + ["É", "Zz", "\x1f", " "]
    texts = [None, "", " \t", "One two", "one  TWO\n", "word"]
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(3, 400))
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    rows = [(i * 7 % 1000 - 100, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9], (None, "x")], "doc_id long, text string")
    got = simhash.near_duplicates(docs).collect()
    prints = {d: plain_fingerprint(t) for d, t in rows}
    groups = plain_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(got) == len(rows) + 1
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in got} == {(d, f, groups[d]) for d, f in prints.items()}
    kept = simhash.keep_one(docs)
    assert {r.doc_id for r in kept.collect()} == {None, *groups.values()}
    assert kept.count() == 1 + len(set(groups.values()))
    assert kept.columns == docs.columns


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(50)) for name in "abcd")
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (None, a, "x"),  # repeats of a row, copies with and without an id
            (3, b, "x"), (3, c, "x"), (4, c, "x"),  # two texts of one id
            (2, b, "x"), (None, d, "x"), (None, d, "x"), (None, d.upper(), "x"), (5, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, fingerprint string")
    got = [tuple(r) for r in simhash.keep_one(docs).collect()]
    assert sorted((r[0] or 0, (r[1] or "").lower()) for r in got) == [(0, d), (1, a), (2, b), (3, c), (5, "")]
    assert sorted(map(str, got)) == sorted(str(tuple(r)) for r in simhash.keep_one(docs.repartition(5)).collect())


def test_components_of_chains_and_stars(spark):
    rng = random.Random(6)
    ids = rng.sample(range(10_000), 400)
    edges = [*zip(ids[:150], ids[1:151]), *((ids[200], x) for x in ids[201:300]), (ids[310], ids[311]), (ids[320], ids[320])]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {**dict.fromkeys(ids[:151], min(ids[:151])), **dict.fromkeys(ids[200:300], min(ids[200:300])),
            **dict.fromkeys(ids[310:312], min(ids[310:312]))}
    assert got == want


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, fingerprint int, id int")
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_one(none).columns == none.columns


def test_slices_change_the_work_alone(spark):
    rng = np.random.default_rng(8)
    prints = rng.integers(-(1 << 63), (1 << 63) - 1, 400)
    bits = lambda n: np.bitwise_xor.reduce([1 << int(b) for b in rng.choice(63, n, replace=False)])
    close = [int(p) ^ int(bits(n)) for p, n in zip(prints, rng.integers(1, 7, 400), strict=True)]
    table = sorted({*map(int, prints), *close})
    frame = spark.createDataFrame([(p, i) for i, p in enumerate(table)], "fingerprint long, id long")
    want = {frozenset((i, j)) for i, p in enumerate(table) for j in range(i) if ((p ^ table[j]) & (1 << 64) - 1).bit_count() <= 4}
    assert len(want) > 100
    for equal in (0, 1, 2):
        assert {frozenset(r) for r in simhash.links(frame, 4, equal).collect()} == want
    assert simhash.slices_for(10**5, 4) == 0 < simhash.slices_for(10**9, 4)
