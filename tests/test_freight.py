"""Cheapest transfers against every way to share out small amounts."""

import itertools
import random

import pytest

from shelfwatch.operators.freight import cheapest_flows, cheapest_transfers, transfer_costs


def best(surplus, need, lanes):
    """The most that can move, and its least cost, by trying all whole amounts."""
    found = (0, 0.0)
    for units in itertools.product(*(range(int(min(surplus[a], need[b])) + 1) for a, b in lanes)):
        out, came = dict.fromkeys(surplus, 0), dict.fromkeys(need, 0)
        for (a, b), n in zip(lanes, units, strict=True):
            out[a] += n
            came[b] += n
        if all(out[a] <= surplus[a] for a in out) and all(came[b] <= need[b] for b in came):
            found = max(found, (sum(units), -sum(n * lanes[lane] for lane, n in zip(lanes, units, strict=True))))
    return found[0], -found[1]


def test_moves_the_most_at_the_least_cost():
    rnd = random.Random(9)
    for _ in range(60):
        surplus = {f"d{i}": float(rnd.randint(1, 4)) for i in range(rnd.randint(1, 3))}
        need = {f"s{i}": float(rnd.randint(1, 4)) for i in range(rnd.randint(1, 2))}
        lanes = {(a, b): float(rnd.randint(0, 9)) for a in surplus for b in need if rnd.random() < 0.8}
        flows = cheapest_flows(surplus, need, lanes)
        assert all(sum(q for (a, _), q in flows.items() if a == d) <= surplus[d] + 1e-9 for d in surplus)
        assert (sum(flows.values()), sum(q * lanes[lane] for lane, q in flows.items())) == pytest.approx(best(surplus, need, lanes))


def test_transfers_of_items(spark):
    series = spark.createDataFrame(
        [("K", "full", 100.0, 1.0), ("K", "some", 20.0, None), ("K", "empty", 0.0, 4.0), ("K", None, 500.0, 1.0), ("K", "unknown", None, 1.0),
         ("L", "full", 50.0, None), (None, "empty", 0.0, 1.0), ("M", "some", 9.0, None), ("M", "empty", -5.0, None)],
        "sku string, site string, current_stock double, mean_consumption double")
    rates = spark.createDataFrame(
        [("full", "empty", 3.0), ("full", "empty", 2.0), ("full", "empty", None), ("some", "empty", 1.0), ("some", "empty", -1.0),
         ("some", "empty", float("nan")), ("full", "some", 0.1)], "from_site string, to_site string, cost_per_unit double")
    moves = cheapest_transfers(series, rates)
    assert {(r.sku, r.from_site, r.to_site): (r.quantity, r.cost) for r in moves.collect()} == {
        ("K", "some", "empty"): (20.0, 20.0), ("K", "full", "empty"): (40.0, 80.0), ("M", "some", "empty"): (5.0, 5.0)}
    assert {tuple(r) for r in transfer_costs(moves, series).collect()} == {("K", 60.0, 100.0, 0.0), ("M", 5.0, 5.0, 0.0)}
