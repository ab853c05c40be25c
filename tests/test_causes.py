"""Causes of stock-outs against a day-by-day search, on random rows made up for the test."""

import datetime as dt
import random

from shelfwatch.operators.causes import stockout_causes
from shelfwatch.operators.orders import order_fulfilment

DAY = dt.date(2026, 1, 1)
STOCK = "sku string, site string, on_hand double, stock_date date, loaded_at timestamp"
SEGMENTS = "sku string, site string, segment string, ingested_on date, comment string"
ORDERS = "order_id long, sku string, site string, supplier string, quantity double, ordered_on date, promised_on date"
MOVEMENTS = "movement_id long, sku string, site string, kind string, quantity double, moved_on date"


def tables(spark, stock, orders, movements):
    return (spark.createDataFrame(stock, STOCK), spark.createDataFrame([("K1", "N", "A", DAY, None)], SEGMENTS),
            spark.createDataFrame(orders, ORDERS), spark.createDataFrame(movements, MOVEMENTS))


def expected(balances, orders, done):
    """Each day's zero that follows no zero, with the orders and the other sites' balances of that day."""
    out = set()
    for (sku, site), held in balances.items():
        days = sorted(held)
        for before, day in zip([None, *days], days):
            if held[day] != 0 or (before is not None and held[before] == 0):
                continue
            waiting = [o for o in orders if (o[1], o[2]) == (sku, site) and o[0] in done and o[5] <= day and (done[o[0]] is None or done[o[0]] > day)]
            late = [o for o in waiting if o[6] is not None and o[6] < day]
            elsewhere = 0.0
            for (other, place), theirs in balances.items():
                if other == sku and place != site and min(theirs) <= day <= max(theirs):
                    elsewhere += max(theirs[max(d for d in theirs if d <= day)], 0)
            cause = "entrega atrasada" if late else "pedido em andamento" if waiting else "sem pedido"
            out.add((sku, site, "A" if (sku, site) == ("K1", "N") else "sem segmentacao", day, len(waiting), len(late), elsewhere, cause))
    return out


def test_matches_a_search_day_by_day(spark):
    rng = random.Random(5)
    on = lambda last: DAY + dt.timedelta(rng.randrange(last))
    keys = [(sku, site) for sku in ("K1", "K2", "K3") for site in ("N", "S", "W")]
    balances = {key: {on(40): float(rng.choice([0, 0, 0, 2, 5, -1])) for _ in range(15)} for key in keys}
    balances["K1", "S"][DAY] = 7891234567895.0  # a barcode
    stock = [(*key, units, day, dt.datetime(2026, 3, 1)) for key, held in balances.items() for day, units in held.items()]
    stock += stock[:20]  # repeated rows
    stock += [(*key, 3.0, day, dt.datetime(2026, 2, 1)) for key, held in balances.items() for day in list(held)[:3]]  # restated since
    stock += [("K1", "N", None, DAY + dt.timedelta(50), dt.datetime(2026, 3, 1)), (None, "N", 0.0, DAY, None), ("K1", None, 0.0, DAY, None)]
    orders = [(i, *rng.choice(keys), "P", float(rng.randint(1, 6)), on(40), rng.choice([None, on(50)])) for i in range(60)]
    orders += [(100, None, "N", "P", 1.0, DAY, DAY), (101, "K1", "N", "P", None, DAY, DAY)]
    movements = [(i, *rng.choice(keys), "entrada", float(rng.randint(1, 6)), on(40)) for i in range(50)]
    given = tables(spark, stock, orders, movements)
    done = {r.order_id: r.completed_on for r in order_fulfilment(*given[2:]).collect()}
    found = stockout_causes(*given).drop("end_date", "ongoing").collect()
    want = expected(balances, orders, done)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert len({r.cause for r in found}) == 3


def test_empty_tables(spark):
    assert stockout_causes(*tables(spark, [], [], [])).count() == 0
    only = stockout_causes(*tables(spark, [("K1", "N", 0.0, DAY, None)], [], [])).first()
    assert (only.open_orders, only.units_elsewhere, only.cause, only.ongoing) == (0, 0.0, "sem pedido", True)
