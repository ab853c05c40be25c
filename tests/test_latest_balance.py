"""The latest balance is found without sorting rows, whatever the balances are."""

import random
from datetime import date, timedelta

from shelfwatch.operators import series

SCHEMA = "sku string, site string, on_hand double, stock_date date"


def test_any_balance_and_day_is_found(spark):
    # Made-up balances: usual ones, and such that have many decimals or are very large.
    rng = random.Random(7)
    balances = [None, 0.0, 3.0, -2.5, 0.125, 0.1, 1 / 3, 1e15, -1e300, 268435456.5, 7.0004]
    days = [None, date(1, 1, 1), date(1969, 12, 30), date(9999, 12, 31), *[date(2026, 1, 1) + timedelta(days=d) for d in range(4)]]
    rows = [(f"K{rng.randrange(150)}", rng.choice(["S", None]), rng.choice(balances), rng.choice(days[rng.choice([0, 4]):])) for _ in range(900)]
    order = lambda r: (r[3] is not None, r[3] or date.min, r[2] is not None, r[2] or 0.0)
    want = {}
    for r in rows:
        want[r[:2]] = max(want.get(r[:2], r), r, key=order)
    found = series.current_stock(spark.createDataFrame(rows, SCHEMA)).selectExpr("sku", "site", "current_stock", "cast(stock_date as string) as day").collect()
    assert {(r.sku, r.site): (r.current_stock, r.day) for r in found} == {k: (r[2], r[3] and r[3].isoformat()) for k, r in want.items()}
    assert len(found) == len(want)


def test_rows_are_not_sorted(spark):
    stock = spark.createDataFrame([("K", "S", 1.0, date(2026, 1, 1))], SCHEMA)
    steps = series.current_stock(stock)._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert "HashAggregate" in [s for s in steps if "Aggregate" in s][-1]  # the one that reads the rows
