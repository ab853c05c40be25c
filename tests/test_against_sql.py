"""Every report against its plain-SQL statement, on the smallest tables and on
the small copy that holds NULLs, repeated rows and repeated keys."""

import os

import compare
import pytest

from shelfwatch.operators import plain_sql as R
from shelfwatch.plans import jobs

# Report, job, SQL.
CASES = [
    ("read_stock", jobs.read_stock_table, R.READ_STOCK),
    ("read_segments", jobs.read_segment_table, R.READ_SEGMENTS),
    ("unified_stock", jobs.unified_stock, R.UNIFIED_STOCK),
    ("unified_stock_as_of", jobs.unified_stock_as_of, R.UNIFIED_STOCK_AS_OF),
    ("latest_segment", jobs.latest_segment, R.LATEST_SEGMENT),
    ("segment_coverage", jobs.segment_coverage, R.SEGMENT_COVERAGE),
    ("unsegmented_share", jobs.unsegmented_share, R.UNSEGMENTED_SHARE),
    ("sku_match_counts", jobs.sku_match_counts, R.SKU_MATCH_COUNTS),
    ("segment_mix_by_site", jobs.segment_mix_by_site, R.SEGMENT_MIX_BY_SITE),
    ("segment_tie_conflicts", jobs.segment_tie_conflicts, R.SEGMENT_TIE_CONFLICTS),
    ("segment_versions_scd", jobs.segment_versions_scd, R.SEGMENT_VERSIONS_SCD),
    ("segment_changes", jobs.segment_changes, R.SEGMENT_CHANGES),
    ("load_segment_history", jobs.load_segment_history, R.LOAD_SEGMENT_HISTORY),
    ("stockout_by_segment", jobs.stockout_by_segment, R.STOCKOUT_BY_SEGMENT),
    ("stockout_by_segment_last_day", jobs.stockout_by_segment_last_day, R.STOCKOUT_BY_SEGMENT_LAST_DAY),
    ("stockout_by_site_segment", jobs.stockout_by_site_segment, R.STOCKOUT_BY_SITE_SEGMENT),
    ("daily_stockout_trend", jobs.daily_stockout_trend, R.DAILY_STOCKOUT_TREND),
    ("monthly_stockout_by_segment", jobs.monthly_stockout_by_segment, R.MONTHLY_STOCKOUT_BY_SEGMENT),
    ("critical_stockouts", jobs.critical_stockouts, R.CRITICAL_STOCKOUTS),
    ("stockout_history", jobs.stockout_history, R.STOCKOUT_HISTORY),
    ("stockout_episodes", jobs.stockout_episodes, R.STOCKOUT_EPISODES),
    ("longest_stockout_episodes", jobs.longest_stockout_episodes, R.LONGEST_STOCKOUT_EPISODES),
    ("stockout_recovery_time", jobs.stockout_recovery_time, R.STOCKOUT_RECOVERY_TIME),
    ("critical_open_stockouts", jobs.critical_open_stockouts, R.CRITICAL_OPEN_STOCKOUTS),
    ("stockout_pareto_skus", jobs.stockout_pareto_skus, R.STOCKOUT_PARETO_SKUS),
    ("top_stockout_series_per_site", jobs.top_stockout_series_per_site, R.TOP_STOCKOUT_SERIES_PER_SITE),
    ("unclassified_series_backlog", jobs.unclassified_series_backlog, R.UNCLASSIFIED_SERIES_BACKLOG),
    ("flag_stockouts", jobs.flag_stockouts, R.FLAG_STOCKOUTS),
    ("episode_starts", jobs.episode_starts, R.EPISODE_STARTS),
    ("episode_starts_strict", jobs.episode_starts_strict, R.EPISODE_STARTS_STRICT),
    ("stock_changes", jobs.stock_changes, R.STOCK_CHANGES),
    ("stockout_summary", jobs.stockout_summary, R.STOCKOUT_SUMMARY),
    ("current_stock", jobs.current_stock, R.CURRENT_STOCK),
    ("current_status", jobs.current_status, R.CURRENT_STATUS),
    ("last_day_snapshot", jobs.last_day_snapshot, R.LAST_DAY_SNAPSHOT),
    ("stock_by_series", jobs.stock_by_series, R.STOCK_BY_SERIES),
    ("mean_consumption", jobs.mean_consumption, R.MEAN_CONSUMPTION),
    ("stale_series", jobs.stale_series, R.STALE_SERIES),
    ("days_of_cover", jobs.days_of_cover, R.DAYS_OF_COVER),
    ("sku_spread", jobs.sku_spread, R.SKU_SPREAD),
    ("reorder_point", jobs.reorder_point, R.REORDER_POINT),
    ("stockout_cost_by_site", jobs.stockout_cost_by_site, R.STOCKOUT_COST_BY_SITE),
    ("replenishment_action", jobs.replenishment_action, R.REPLENISHMENT_ACTION),
    ("redistribution_signal", jobs.redistribution_signal, R.REDISTRIBUTION_SIGNAL),
    ("replenishment_plan", jobs.replenishment_plan, R.REPLENISHMENT_PLAN),
    ("replenishment_plan_excess30", jobs.replenishment_plan_excess30, R.REPLENISHMENT_PLAN_EXCESS30),
    ("redistribution_by_cover", jobs.redistribution_by_cover, R.REDISTRIBUTION_BY_COVER),
    ("replenishment_plan_as_of", jobs.replenishment_plan_as_of, R.REPLENISHMENT_PLAN_AS_OF),
    ("transfer_candidates", jobs.transfer_candidates, R.TRANSFER_CANDIDATES),
    ("inventory_kpis", jobs.inventory_kpis, R.INVENTORY_KPIS),
    ("replenishment_summary", jobs.replenishment_summary, R.REPLENISHMENT_SUMMARY),
    ("supply_plan", jobs.supply_plan, R.SUPPLY_PLAN),
    ("network_stockouts", jobs.network_stockouts, R.NETWORK_STOCKOUTS),
    ("stockout_duration_curve", jobs.stockout_duration_curve, R.STOCKOUT_DURATION_CURVE),
    ("input_quality", jobs.input_quality, R.INPUT_QUALITY),
    ("duplicate_snapshot_keys", jobs.duplicate_snapshot_keys, R.DUPLICATE_SNAPSHOT_KEYS),
    ("dedupe_stock_snapshots", jobs.dedupe_stock_snapshots, R.DEDUPE_STOCK_SNAPSHOTS),
    ("site_freshness", jobs.site_freshness, R.SITE_FRESHNESS),
    ("demand_fill_rate", jobs.demand_fill_rate, R.DEMAND_FILL_RATE),
    ("segment_from_requests", jobs.segment_from_requests, R.SEGMENT_FROM_REQUESTS),
    ("stock_reconciliation", jobs.stock_reconciliation, R.STOCK_RECONCILIATION),
    ("repair_segment_keys", jobs.repair_segment_keys, R.REPAIR_SEGMENT_KEYS),
    ("landing_rejects", jobs.landing_rejects, R.LANDING_REJECTS),
    ("delivery_file_summary", jobs.delivery_file_summary, R.DELIVERY_FILE_SUMMARY),
    ("restatement_diffs", jobs.restatement_diffs, R.RESTATEMENT_DIFFS),
    ("ingest_stock_deliveries", jobs.ingest_stock_deliveries, R.INGEST_STOCK_DELIVERIES),
    ("export_report_csv", jobs.export_report_csv, R.EXPORT_REPORT_CSV),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    df = job(spark, folder)
    cols, expected = compare.rows_of_duck(compare.duck(folder), sql)
    assert list(df.columns) == list(cols)
    problems = compare.diff(compare.rows_of_spark(df), expected)
    assert not problems, "\n".join(problems)
