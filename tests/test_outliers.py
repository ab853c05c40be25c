"""Implausible balances: wrong entries are found, ordinary growth is not."""

import datetime as dt

from shelfwatch.operators.outliers import judged_balances, usual_levels


def test_holds_back_what_cannot_be_true(spark):
    day = dt.date(2026, 1, 1)
    steady = [("steady", "S", 10.0 + i % 3, day + dt.timedelta(i), None) for i in range(20)]
    rows = steady + [
        ("steady", "S", 7891234567895.0, day + dt.timedelta(30), None),  # a barcode, made up for the test
        ("steady", "S", -7891234567895.0, day + dt.timedelta(31), None),
        ("steady", "S", 300.0, day + dt.timedelta(32), None),  # a large delivery
        ("steady", "S", None, day + dt.timedelta(33), None), ("steady", "S", float("nan"), day + dt.timedelta(34), None),
        ("steady", "S", float("inf"), day + dt.timedelta(35), None),
        ("steady", "new", 7891234567895.0, day, None),  # its only balance there: the item's level decides
        ("tenths", "S", 0.1, day, None), ("tenths", "S", 4.0, day + dt.timedelta(1), None), (None, None, 0.0, day, None)]
    stock = spark.createDataFrame(rows, "sku string, site string, on_hand double, stock_date date, loaded_at timestamp")
    got = judged_balances(stock, usual_levels(stock)).collect()
    assert len(got) == len(rows)
    held = {(r.site, r.on_hand, r.level_of) for r in got if r.implausible}
    assert held == {("S", 7891234567895.0, "series"), ("S", -7891234567895.0, "series"), ("S", float("inf"), "series"),
                    ("new", 7891234567895.0, "item")}
