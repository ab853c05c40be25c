"""Plan shape: no Python evaluation, one stock scan per per-series report,
and shuffles only where the work needs them."""

import os
import re

import pytest

from shelfwatch.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["stockout_history", "replenishment_plan", "episode_starts", "stock_changes",
                                  "unified_stock_as_of", "ingest_stock_deliveries", "stockout_pareto_skus",
                                  "reorder_point", "stockout_cost_by_site", "stockout_recovery_time"])
def test_no_python_nodes(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def stock_scans(df):
    text = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in text.split("\n") if "FileScan" in line and "stock_snapshots" in line]


def test_series_reports_scan_stock_once(spark, folder):
    for name in ("stockout_history", "replenishment_plan", "stockout_episodes", "reorder_point",
                 "stockout_recovery_time", "stockout_cost_by_site"):
        assert len(stock_scans(getattr(jobs, name)(spark, folder))) == 1, name


def test_scans_read_only_needed_columns(spark, folder):
    for name in ("stockout_by_segment", "stockout_history", "replenishment_plan", "reorder_point",
                 "stockout_cost_by_site", "stockout_recovery_time"):
        scans = stock_scans(getattr(jobs, name)(spark, folder))
        assert scans and all("loaded_at" not in line for line in scans), name


def test_rank_filter_limits_before_shuffle(spark, folder):
    df = jobs.longest_stockout_episodes(spark, folder)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_reports_that_group_the_plan_do_not_sort_it_first(spark, folder):
    for name in ("inventory_kpis", "replenishment_summary", "approx_cover_quantiles", "top_stockout_series_per_site"):
        assert "rangepartitioning" not in plan_text(getattr(jobs, name)(spark, folder)), name


def test_daily_trend_does_not_group_rows_per_series_and_day(spark, folder):
    assert not re.search(r"Aggregate\(keys?=\[sku#\d+, site#\d+, stock_date", plan_text(jobs.daily_stockout_trend(spark, folder)))


def test_history_sorts_finished_rows(spark, folder):
    # The sort samples its input first, which must not order all balances again.
    text = plan_text(jobs.stockout_history(spark, folder))
    assert re.search(r"Exchange rangepartitioning.*\n.*Exchange RoundRobinPartitioning", text)


@pytest.mark.parametrize("name", ["episode_starts", "episode_starts_strict", "stock_changes"])
def test_row_reports_group_the_stock_once(spark, folder, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only after a run
    try:
        assert "ReusedExchange" in plan_text(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
