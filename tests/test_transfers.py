"""Transfer allocation against a step-by-step greedy allocation."""

import random
from collections import Counter

import pytest

from shelfwatch.operators.transfers import supply_plan, transfer_allocation

SCHEMA = "sku string, site string, segment string, current_stock double, mean_consumption double"


def greedy(rows, target=15.0):
    out = {}
    for sku in {r[0] for r in rows if r[0] is not None}:
        shorts, donors = [], []
        for _, site, seg, cur, m in (r for r in rows if r[0] == sku):
            if cur is None or site is None:  # takes part in no transfer
                continue
            over = cur - (m or 0.0) * target
            if over < 0:
                shorts.append([0 if seg == "A" else 1, seg, -over, site])
            elif over > 0:
                donors.append([over, site])
        shorts.sort(key=lambda s: (s[0], s[1], -s[2], s[3]))
        donors.sort(key=lambda d: (-d[0], d[1]))
        i = j = 0
        while i < len(donors) and j < len(shorts):
            q = min(donors[i][0], shorts[j][2])
            out[(sku, donors[i][1], shorts[j][3])] = q
            donors[i][0] -= q
            shorts[j][2] -= q
            i += donors[i][0] == 0
            j += shorts[j][2] == 0
    return out


def test_matches_greedy(spark):
    rnd = random.Random(11)
    rows = []
    for k in range(60):
        for s in range(rnd.randint(1, 6)):
            cur = rnd.choice([0.0, 0.0, 2.0, 5.0, 40.0, 120.0, 300.5, None, -1.0, 7891234567895.0])
            rows.append((f"K{k}", f"S{s}", rnd.choice(["A", "B", "C", "D", "sem segmentacao"]), cur, rnd.choice([None, 0.5, 1.0, 3.0, 7.25])))
    rows += [(None, "S0", "A", 0.0, 1.0), ("K0", None, "A", 0.0, 1.0), ("K1", None, "A", 900.0, None)]
    series = spark.createDataFrame(rows, SCHEMA)
    got = {(r.sku, r.donor_site, r.short_site): r.quantity for r in transfer_allocation(series).collect()}
    assert got and got == pytest.approx(greedy(rows))
    moved = Counter()
    for (sku, _, _), quantity in got.items():
        moved[sku] += quantity
    plan = {r.sku: r for r in supply_plan(series).collect()}
    assert dict(moved) == pytest.approx({sku: r.transfer_quantity for sku, r in plan.items() if r.transfer_quantity})
    assert all(r.total_need == pytest.approx(r.transfer_quantity + r.purchase_quantity) for r in plan.values())
