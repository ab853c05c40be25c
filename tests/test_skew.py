"""A hot group of identical rows must not change any result, and row-level
outputs must expand it back exactly, chunk by chunk."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import series, stockouts

HOT = 25_000


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: one item-site-day repeated HOT times, plus a short series.
    base = [
        ("HOT", "S1", 5.0, date(2026, 1, 1)),
        ("HOT", "S1", 0.0, date(2026, 1, 3)),
        ("HOT", "S1", 2.0, date(2026, 1, 4)),
        ("COLD", "S2", 0.0, date(2026, 1, 1)),
        ("COLD", "S2", None, date(2026, 1, 2)),
        ("COLD", "S2", 0.0, date(2026, 1, 3)),
    ]
    hot = spark.range(HOT).select(
        F.lit("HOT").alias("sku"), F.lit("S1").alias("site"), F.lit(0.0).alias("on_hand"),
        F.lit(date(2026, 1, 2)).alias("stock_date"),
    )
    df = spark.createDataFrame(base, "sku string, site string, on_hand double, stock_date date").unionByName(hot)
    return df.withColumn("loaded_at", F.lit(datetime(2026, 1, 5)))


def test_episode_starts_expand_hot_group(spark, skewed, monkeypatch):
    monkeypatch.setattr(series, "EXPAND_CHUNK", 1000)
    out = series.episode_starts(skewed)
    assert out.count() == HOT + 6
    starts = out.filter("is_episode_start = 1").orderBy("sku", "stock_date").collect()
    assert [(r.sku, r.stock_date) for r in starts] == [
        ("COLD", date(2026, 1, 1)), ("COLD", date(2026, 1, 3)), ("HOT", date(2026, 1, 2)),
    ]


def test_stock_changes_expand_hot_group(spark, skewed, monkeypatch):
    monkeypatch.setattr(series, "EXPAND_CHUNK", 1000)
    out = series.stock_changes(skewed).filter("sku = 'HOT'")
    counts = {r.stock_change: r["count"] for r in out.groupBy("stock_change").count().collect()}
    assert counts == {None: 1, -5.0: 1, 0.0: HOT - 1 + 1, 2.0: 1}


def test_summary_counts_every_copy(spark, skewed):
    h = {r.sku: r for r in stockouts.stockout_history(skewed, spark.createDataFrame(
        [("HOT", "S1", "A", date(2025, 1, 1))], "sku string, site string, segment string, ingested_on date")).collect()}
    assert h["HOT"].stockout_days == HOT + 1
    assert h["HOT"].episode_count == 1
    assert h["HOT"].first_stockout == date(2026, 1, 2)
    assert h["HOT"].current_status == "disponivel"
    assert h["COLD"].episode_count == 2
    assert h["COLD"].stockout_days == 2
