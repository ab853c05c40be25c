"""Histories put together from parts give the same stock-outs as all rows at once."""

import os
import random
from datetime import date, timedelta

import compare
from shelfwatch.operators import series, zero_runs
from shelfwatch.streaming.stock_state import StockStateSink, read_result

SCHEMA = "sku string, site string, on_hand double, stock_date date"
HISTORY = ["row_count", "stockout_days", "first_stockout", "last_stockout", "episode_count"]


def test_parts_in_any_order_equal_the_whole(spark):
    # Made-up balances of few days and values, so that days repeat, disagree and leave gaps; some are from before 1970.
    rng = random.Random(4)
    rows = [(rng.choice(["A", "B", "C", "D", "E", None]), rng.choice(["S", "T"]), rng.choice([0.0, 0.0, -0.0, 3.0, -1.0, None]),
             rng.choice([None, *[date(1969, 11, 1) + timedelta(days=rng.randrange(130))] * 9])) for _ in range(700)]
    parts = [spark.createDataFrame(rows[i::3], SCHEMA) for i in range(3)]
    levels = zero_runs.combined(zero_runs.period_levels(parts[2]).union(zero_runs.period_levels(parts[0])).union(zero_runs.period_levels(parts[1])))
    stock = spark.createDataFrame(rows, SCHEMA)
    out = series.is_zero("current_stock").alias("out")
    of = lambda df: compare.rows_of_spark(df.select("sku", "site", *HISTORY, out))
    assert not compare.diff(of(zero_runs.zero_history(levels)), of(series.series_summary(stock)))
    began = series.episode_starts(stock).where("is_episode_start = 1 and stock_date is not null").select("sku", "site", "stock_date")
    found = zero_runs.start_dates(levels).selectExpr("sku", "site", "explode(starts) as stock_date")
    assert not compare.diff(compare.rows_of_spark(found), compare.rows_of_spark(began))


def test_a_batch_keeps_no_row_per_balance(spark, tmp_path):
    out = str(tmp_path / "out")
    days = [("A", "S", float(d % 3), date(2026, 1, 1) + timedelta(days=d)) for d in range(100)]
    StockStateSink(out, ["stockout_history"])(spark.createDataFrame(days, SCHEMA), 0)
    assert spark.read.parquet(os.path.join(out, "groups", "v=*")).count() <= 6


def test_rates_and_alerts_keep_no_summary_per_series(spark, tmp_path):
    out = str(tmp_path / "out")
    days = [("A", "S", float(d % 3), date(2026, 1, 1) + timedelta(days=d)) for d in range(100)]
    segments = spark.createDataFrame([("A", "S", "A", date(2025, 1, 1))], "sku string, site string, segment string, ingested_on date")
    StockStateSink(out, ["stockout_by_segment", "critical_alerts"], lambda: segments)(spark.createDataFrame(days, SCHEMA), 0)
    assert set(os.listdir(out)) == {"segments", "series_counts", "groups", "alert_log"}
    assert read_result(spark, out, "critical_alerts").count() == 34
    assert read_result(spark, out, "stockout_by_segment").first().stockout_rows == 34
