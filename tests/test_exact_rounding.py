"""Rounded figures at values where an early cut or an inexact double would show."""

import datetime as dt

import fixtures
import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.columns import pct, share
from shelfwatch.operators.ranking import global_rank
from shelfwatch.operators.replenishment import days_of_cover, inventory_kpis, plan_rows, replenishment_plan
from shelfwatch.operators.transfers import transfer_allocation


@pytest.mark.parametrize("balances, cover", [
    ((2_375_002.0, 1_375_001.0), 1.37),  # one drop of 1,000,001; 1.3749996
    ((0.3, 0.29999999999999993), 5.4e15),  # a drop below nine decimals is still a drop; means keep 18
    ((0.0, 5.0), None),
    ((7891234567895.0, 7891234567885.0), 789123456788.5),  # a barcode typed as a balance
    ((1e300, 5.0, 4.0), 0.0),
])
def test_cover_is_rounded_once(spark, balances, cover):
    rows = [("a", "x", b, dt.date(2026, 1, i + 1), None) for i, b in enumerate(balances)]
    stock = spark.createDataFrame(rows, "sku string, site string, on_hand double, stock_date date, loaded_at timestamp")
    got = days_of_cover(stock).first()["cover_days"]
    assert got == (None if cover is None else pytest.approx(cover, rel=0.02 if cover > 1e9 else 1e-12))


def test_shares_round_true_halves_up(spark):
    row = spark.range(1).select(share(F.lit(57), F.lit(800), 4), pct(F.lit(23), F.lit(4000)), pct(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (0.0713, 0.58, None)


def test_ranks_do_not_depend_on_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = global_rank(spark.range(5000).withColumn("v", F.col("id") % 7), [F.desc("v"), F.col("id")], "v")
        assert [r["rank"] for r in ranked.orderBy("rank").select("rank").collect()] == list(range(1, 5001))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_no_transfer_to_an_unknown_balance(spark):
    plan = spark.createDataFrame([("a", "full", "A", 100.0, 1.0, 100.0), ("a", "unknown", "A", None, 1.0, None), ("a", "empty", "A", 0.0, 1.0, 0.0)],
                                 "sku string, site string, segment string, current_stock double, mean_consumption double, cover_days double")
    assert [r.short_site for r in transfer_allocation(plan).collect()] == ["empty"]


def test_one_huge_balance_leaves_the_plan_whole(spark):
    stock, segments = fixtures.tables(spark)
    day = dt.date(2026, 2, 24)
    huge = spark.createDataFrame([("K1", "N", 7891234567895.0, day, None), ("K9", "N", -1e300, day, None), ("K9", "N", 1e300, day, None)], stock.schema)
    usual = {(r.sku, r.site): r for r in replenishment_plan(stock, segments).collect()}
    got = {(r.sku, r.site): r for r in replenishment_plan(stock.union(huge), segments).collect()}
    assert got.keys() == usual.keys() | {("K9", "N")}
    assert got["K1", "N"].current_stock == 7891234567895.0
    assert all(got[k].cover_days == usual[k].cover_days for k in usual if k != ("K1", "N"))
    assert len(inventory_kpis(plan_rows(stock.union(huge), segments)).collect()) == 3


def test_mean_cover_rounds_true_halves_up(spark):
    plan = spark.createDataFrame([("a", "x", "A", 1.0, 1.0), ("b", "x", "A", 1.0, 1.01), ("c", "y", "A", -1.0, -1.0), ("d", "y", "A", -1.0, -1.01),
                                  ("e", "z", "A", 1.0, None)], "sku string, site string, segment string, current_stock double, cover_days double")
    assert {r.site: r.mean_cover_days for r in inventory_kpis(plan).collect()} == {"x": 1.01, "y": -1.01, "z": None}


def test_series_without_a_key_has_no_cover(spark):
    rows = [(None, "x", 10.0, dt.date(2026, 1, 1), None), (None, "x", 7.0, dt.date(2026, 1, 2), None)]
    stock = spark.createDataFrame(rows, "sku string, site string, on_hand double, stock_date date, loaded_at timestamp")
    assert tuple(days_of_cover(stock).first()) == (None, "x", 7.0, 0.0, None)
