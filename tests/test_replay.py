"""Replayed requests against a version that follows one series at a time."""

import datetime as dt
import random

import pytest

from shelfwatch.operators.replay import replenishment_replay

DAY = dt.date(2026, 1, 1)


def by_hand(balances, requests, low=15.0, high=45.0, lead=7):
    days = sorted(balances)
    stock, lost, asked, orders, held, due = balances[days[0]], 0.0, 0.0, 0, 0.0, {}
    for n in range(1, (days[-1] - days[0]).days + 1):
        day = days[0] + dt.timedelta(n)
        stock += due.pop(n, 0.0)
        for units, _ in requests.get(day, []):
            served = min(stock, units)
            stock, lost, asked = stock - served, lost + units - served, asked + units
        ready = stock + sum(due.values())
        if low * asked / n - ready > 1e-6:
            due[n + lead] = high * asked / n - ready
            orders += 1
        held += stock
    inside = [r for d, rs in requests.items() if days[0] < d <= days[-1] for r in rs]
    return (sum(u for u, _ in inside), sum(max(u - q, 0) for u, q in inside), lost, orders, held / (days[-1] - days[0]).days)


def test_matches_day_by_day(spark):
    rnd = random.Random(3)
    stock, moves, expected = [], [], {}
    for k in range(40):
        balances = {DAY + dt.timedelta(rnd.randrange(90)): float(rnd.randrange(30)) for _ in range(rnd.choice([1, 2, 20]))}
        requests = {}
        for _ in range(rnd.choice([0, 3, 60])):
            units = rnd.choice([1.0, 2.0, 0.5, 9.0])
            requests.setdefault(DAY + dt.timedelta(rnd.randrange(100)), []).append((units, rnd.choice([0.0, units])))
        stock += [(f"K{k}", "S", b, d, None) for d, b in balances.items()]
        moves += [(f"K{k}", "S", "saida", q, u, d) for d, rs in requests.items() for u, q in rs]
        if len(balances) > 1:
            expected[f"K{k}"] = by_hand(balances, requests)
    stock += [("K0", "S", float("nan"), DAY - dt.timedelta(5), None), ("K0", "S", -4.0, DAY - dt.timedelta(5), None), (None, "S", 1.0, DAY, None)]
    moves += [("K0", "S", "saida", 1.0, None, DAY), ("K0", "S", "entrada", 100.0, None, DAY), ("K0", None, "saida", 1.0, 1.0, DAY)]
    got = replenishment_replay(
        spark.createDataFrame(stock, "sku string, site string, on_hand double, stock_date date, loaded_at timestamp"),
        spark.createDataFrame(moves, "sku string, site string, kind string, quantity double, requested double, moved_on date")).collect()
    assert {r.sku for r in got} == set(expected)
    for r in got:
        assert tuple(r)[2:] == pytest.approx(expected[r.sku], abs=1e-6), r
