"""Estimated reports stay within their stated error of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import replenishment, segments, stockouts
from shelfwatch.plans import jobs


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.01")
    return jobs.stock(spark, folder), jobs.segment_table(spark, folder)


def test_segment_coverage_estimate(tables):
    stock, segs = tables
    exact = {r.segment_status: r.sku_count for r in segments.segment_coverage(stock, segs).collect()}
    est = {r.segment_status: r.sku_count for r in segments.approx_segment_coverage(stock, segs).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == n) if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_small_counts_are_exact(spark):
    from datetime import date

    rows = [(f"S{i}", "X", 1.0, date(2026, 1, 1)) for i in range(97)]
    stock = spark.createDataFrame(rows, "sku string, site string, on_hand double, stock_date date")
    segs = spark.createDataFrame([("S1", "X", "A", date(2025, 1, 1))],
                                 "sku string, site string, segment string, ingested_on date")
    est = {r.segment_status: r.sku_count for r in segments.approx_segment_coverage(stock, segs).collect()}
    assert est == {"segmentacao": 1, "sem segmentacao": 96}


def test_top_stockout_skus(tables):
    stock, _ = tables
    exact = {r.sku: r.stockout_rows for r in stockouts.stockout_pareto_skus(stock).collect()}
    total = sum(exact.values())
    top = {r.sku: r.est_stockout_rows for r in stockouts.approx_top_stockout_skus(stock, k=100).collect()}
    assert len(top) == min(100, len(exact))
    for sku, est in top.items():
        assert exact[sku] <= est <= exact[sku] + 0.001 * total
    heavy = [s for s, n in exact.items() if n > 0.01 * total]
    if len(heavy) <= 100:
        assert set(heavy) <= set(top)


def test_cover_quantiles(tables):
    stock, segs = tables
    plan = replenishment.replenishment_plan(stock, segs)
    got = {r.segment: r for r in replenishment.approx_cover_quantiles(plan).collect()}
    covers = {}
    for r in plan.filter(F.col("cover_days").isNotNull()).select("segment", "cover_days").collect():
        covers.setdefault(r.segment, []).append(r.cover_days)
    assert set(got) == set(covers)
    for seg, values in covers.items():
        values.sort()
        n = len(values)
        assert got[seg].series_count == n
        for q, v in ((0.5, got[seg].p50_cover), (0.9, got[seg].p90_cover)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rk - q * n) <= max(0.01 * n, 1) for rk in ranks), (seg, q)
