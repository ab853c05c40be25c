import numpy as np
import pytest

from shelfwatch.llm import hard_negatives as H
from shelfwatch.llm import query_blocks


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 40), (64, 64, 100), (70, 129, 3)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    m, k, n = shape
    a, b = rng.integers(-(1 << 27), 1 << 27, (m, k)), rng.integers(-(1 << 27), 1 << 27, (k, n))
    assert (H.strassen(a, b) == a @ b).all()


def by_hand(rows, every):
    """All pairs, sorted in full."""
    out = set()
    score = lambda a, b: sum(int(x) * int(y) for x, y in zip(a, b))
    for anchor, label, vector in {r[0]: r for r in rows if r[0] % every == 0}.values():
        scored = sorted(((-score(vector, v), i, other) for i, other, v in rows))
        positives = [(i, -s) for s, i, other in scored if other == label and i != anchor][:5]
        for positive, most in positives:
            window = [(i, -s) for s, i, other in scored if other != label and 80 * most <= -100 * s <= 100 * most][:5]
            out |= {(anchor, positive, rank, i, most, s) for rank, (i, s) in enumerate(window, 1)}
    return out


def test_mines_what_a_full_sort_finds(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 20)) + 0.5
    vectors[100:140] = vectors[100]  # equal rows tie
    table = [(int(i), int(rng.integers(4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None, [1.0]), (510, 1, None), (520, 1, [1.0, None]), (530, 1, [float("nan")]), (540, 1, [float("inf")]), (None, 1, [1.0]),
           (550, 2, []), (560, 2, [0.9] * 30), (570, 3, [0.5])]
    frame = spark.createDataFrame(table + odd, "vec_id long, label int, embedding array<double>").repartition(5)
    rows = H.integer_rows(frame)
    plain = [(i, label, np.floor(np.array(v) * 256).tolist()) for i, label, v in table + odd[6:]]
    monkeypatch.setattr(H, "ANCHORS", 7)  # several blocks
    monkeypatch.setattr(H, "TILE", (3, 50))
    got = {tuple(r) for r in H.mine(rows, rows.where("vec_id % 10 = 0")).collect()}
    assert got == by_hand(plain, 10)
    assert len(got) > 500


def test_no_rows_and_repeated_rows(spark):
    schema = "vec_id long, label int, embedding array<double>, score int"
    empty = H.integer_rows(spark.createDataFrame([], schema))
    assert H.mine(empty, empty).columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = H.integer_rows(spark.createDataFrame([(0, 1, [1.0], 1), (0, 1, [1.0], 1), (1, 1, [1.0], 1), (2, 2, [0.9], 1), (2, 2, [0.9], 1)], schema))
    assert sorted(map(tuple, H.mine(rows, rows.where("vec_id = 0")).collect())) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]


def test_blocks_cover_all_queries(spark):
    blocks = list(query_blocks.in_blocks(spark.range(100), "id", 30))
    assert len(blocks) == 4
    assert sorted(i for b in blocks for i in b["id"]) == list(range(100))


def test_vectors_without_components_all_score_zero(spark):
    rows = H.integer_rows(spark.createDataFrame([(i, i % 2, []) for i in range(4)], "vec_id long, label int, embedding array<float>"))
    got = H.mine(rows, rows.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 2, 1, 1, 0, 0), (0, 2, 2, 3, 0, 0)]
