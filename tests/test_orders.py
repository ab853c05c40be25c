"""Order fulfilment against a step-by-step version, and the accuracy of arrival forecasts."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.orders import order_arrival_forecast, order_fulfilment, unordered_receipts
from shelfwatch.plans import jobs

ORDERS = "order_id long, sku string, site string, supplier string, quantity double, ordered_on date, promised_on date"
MOVEMENTS = "movement_id long, sku string, site string, kind string, quantity double, requested double, moved_on date"
DAY = dt.date(2026, 1, 1)


def by_hand(orders, movements):
    """Each receipt fills the oldest open order of its day or before, then the next."""
    state = {o[0]: [0.0, None, None] for o in orders}
    spare = {}
    for m in sorted(movements, key=lambda m: (m[6], m[0])):
        left = m[4]
        for o in sorted(orders, key=lambda o: (o[5], o[0])):
            if o[1:3] == m[1:3] and o[5] <= m[6] and state[o[0]][2] is None and left > 1e-6:
                units = min(left, o[4] - state[o[0]][0])
                state[o[0]][0] += units
                left -= units
                state[o[0]][1] = state[o[0]][1] or m[6]
                if o[4] - state[o[0]][0] < 1e-6:
                    state[o[0]][2] = m[6]
        if left > 1e-6:
            spare[m[0]] = left
    return state, spare


def test_matches_step_by_step(spark):
    rnd = random.Random(5)
    amount = lambda: rnd.choice([0.1, 0.3, 0.5, 1.0, 2.0, 7.0, 1 / 3])
    day = lambda: DAY + dt.timedelta(rnd.randrange(12))
    orders = [(i, f"K{rnd.randrange(6)}", "S", "X", amount(), day(), None) for i in range(120)]
    movements = [(i, f"K{rnd.randrange(7)}", "S", "entrada", amount(), None, day()) for i in range(120)]
    odd_orders = [(900, None, "S", "X", 1.0, DAY, None), (901, "K1", "S", "X", float("nan"), DAY, None), (902, "K1", "S", "X", -1.0, DAY, None)]
    odd_moves = [(900, "K1", "S", "saida", 5.0, 5.0, DAY), (901, "K1", "S", "entrada", None, None, DAY), (902, "K1", None, "entrada", 9.0, None, DAY)]
    o, m = spark.createDataFrame(orders + odd_orders, ORDERS), spark.createDataFrame(movements + odd_moves, MOVEMENTS)
    state, spare = by_hand(orders, movements)
    got = {r.order_id: r for r in order_fulfilment(o, m).collect()}
    assert got.keys() == state.keys()
    for i, (units, first, complete) in state.items():
        assert got[i].received_quantity == pytest.approx(units, abs=1e-6)
        assert (got[i].first_received_on, got[i].completed_on) == (first, complete)
    left = {r.movement_id: r.unordered_quantity for r in unordered_receipts(o, m).collect()}
    assert left == pytest.approx(spare, abs=1e-6)
    assert any(s[2] for s in state.values()) and any(s[2] is None for s in state.values())


def test_forecast_of_past_orders_beats_promises(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    orders, movements = jobs.purchase_orders(spark, folder), jobs.movements(spark, folder)
    cut = movements.agg(F.max("moved_on")).first()[0] - dt.timedelta(60)
    then = orders.where(F.col("ordered_on") <= cut), movements.where(F.col("moved_on") <= cut)
    truth = order_fulfilment(orders, movements).where(F.col("completed_on") > cut).select("order_id", "completed_on")
    rows = order_arrival_forecast(*then).join(truth, "order_id").collect()
    assert len(rows) >= 1000
    errors = defaultdict(float)
    for r in rows:
        assert r.expected_on > cut
        promise = r.promised_on if r.promised_on and r.promised_on > cut else cut + dt.timedelta(1)
        errors["ours"] += abs((r.expected_on - r.completed_on).days)
        errors["promised"] += abs((promise - r.completed_on).days)
    assert errors["ours"] <= 0.75 * errors["promised"], errors


def test_every_open_order_gets_a_date(spark):
    orders = [(1, "K", "S", None, 5.0, DAY, None), (2, "K", "S", "X", 5.0, DAY + dt.timedelta(40), None), (3, "K", None, "X", 5.0, DAY, None)]
    moves = [(1, "Z", "S", "entrada", 1.0, None, DAY + dt.timedelta(30))]
    rows = order_arrival_forecast(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(moves, MOVEMENTS)).collect()
    assert {r.order_id: r.expected_on > DAY + dt.timedelta(30) for r in rows} == {1: True, 2: True}
    assert next(r.expected_on for r in rows if r.order_id == 2) >= DAY + dt.timedelta(40)
    assert order_arrival_forecast(spark.createDataFrame([], ORDERS), spark.createDataFrame([], MOVEMENTS)).count() == 0
