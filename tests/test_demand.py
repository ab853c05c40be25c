"""Demand worked out by hand, and the accuracy of its forecast on held-back days."""

import datetime as dt
import os
from datetime import date

from pyspark.sql import functions as F

from shelfwatch.functions.columns import finite_or_null
from shelfwatch.operators.demand import demand_fill_rate, demand_forecast
from shelfwatch.plans import jobs

# Made-up movements: item, site, kind, quantity, requested, whether a bike was stopped.
MOVEMENTS = [
    ("K1", "S", "saida", 2.0, 3.0, True), ("K1", "S", "saida", 2.0, 3.0, True), ("K1", "S", "saida", 5.0, 4.0, True),
    ("K1", "S", "saida", None, 4.0, True), ("K1", "S", "saida", 1.0, float("nan"), True), ("K1", "S", "entrada", 9.0, None, None),
    ("K2", "S", "saida", 0.0, 1.0, None), ("K2", None, "saida", 0.0, 0.0, False),
]


def test_fill_rate(spark):
    movements = spark.createDataFrame(MOVEMENTS, "sku string, site string, kind string, quantity double, requested double, bike_stopped boolean")
    segments = spark.createDataFrame([("K1", "S", "A", date(2026, 1, 1))], "sku string, site string, segment string, ingested_on date")
    assert {tuple(r) for r in demand_fill_rate(movements, segments).collect()} == {
        ("S", "A", 3, 10.0, 8.0, 0.8, 2), ("S", "sem segmentacao", 1, 1.0, 0.0, 0.0, 0), (None, "sem segmentacao", 1, 0.0, 0.0, None, 0)}


def test_forecast_beats_repeating_the_last_days(spark, data_root):
    movements = jobs.movements(spark, os.path.join(data_root, "sf0.1"))
    latest = movements.agg(F.max("moved_on")).first()[0]
    cut = latest - dt.timedelta(28)
    units = lambda a, b, name: movements.where((F.col("kind") == "saida") & (F.col("moved_on") > a) & (F.col("moved_on") <= b)).groupBy(
        "sku", "site").agg(F.sum(finite_or_null("requested")).alias(name))
    rows = (demand_forecast(movements.where(F.col("moved_on") <= cut)).join(units(cut, latest, "came"), ["sku", "site"], "left")
            .join(units(cut - dt.timedelta(28), cut, "before"), ["sku", "site"], "left").fillna(0.0).collect())
    assert len(rows) >= 1000
    assert {r.forecast_from for r in rows} == {cut + dt.timedelta(1)}
    ours, naive = (sum(abs(r[c] - r.came) for r in rows) for c in ("expected_demand", "before"))
    assert ours <= 0.95 * naive, (ours, naive)


def test_forecast_of_odd_series(spark):
    day = dt.date(2026, 1, 1)
    rows = [("quiet", "S", "saida", 5.0, day), ("new", "S", "saida", 2.0, day + dt.timedelta(100)), ("nan", "S", "saida", float("nan"), day),
            (None, "S", "saida", 5.0, day), ("in", "S", "entrada", None, day + dt.timedelta(101))]
    moves = spark.createDataFrame(rows, "sku string, site string, kind string, requested double, moved_on date")
    got = {r.sku: (r.forecast_from, r.expected_demand) for r in demand_forecast(moves).collect()}
    assert got.keys() == {"quiet", "new"}
    assert got["quiet"] == (day + dt.timedelta(102), 0.0)
    assert got["new"][1] > 0
