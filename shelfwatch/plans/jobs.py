"""Runnable jobs: each reads the input tables from a data folder and returns
one report as a lazy DataFrame.

The folder holds one Parquet table per input, named ``stock_snapshots``,
``segment_history``, ``stock_landing``, ``stock_movements``, ``purchase_orders`` and
``freight_rates``. Every job reads the whole tables; nothing is sampled or capped.

Jobs that write take an ``output`` folder. Each run writes a new version below it, and
:func:`shelfwatch.plans.reports.latest_version` finds the newest complete one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import (causes, criticality, deliveries, demand, freight, key_repair, orders, outliers, quality, reconciliation, replay,
                                  replenishment, segments, series, shortages, stockouts, suggestions, suppliers, transfers)
from shelfwatch.plans import reports
from shelfwatch.plans.keyed_table import WHOLE, complete_versions, newest_rows
from shelfwatch.session import checkpoint_dir, fresh_path
from shelfwatch.sources.series_table import save_by_series
from shelfwatch.sources.tables import read_landing, read_segments, read_stock

STOCK_TABLE = "stock_snapshots"
SEGMENT_TABLE = "segment_history"
LANDING_TABLE = "stock_landing"
MOVEMENT_TABLE = "stock_movements"
ORDER_TABLE = "purchase_orders"
RATE_TABLE = "freight_rates"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stock(spark: SparkSession, data_dir: str, clean: bool = True) -> DataFrame:
    return read_stock(spark, table_path(data_dir, STOCK_TABLE), clean=clean)


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_segments(spark, table_path(data_dir, SEGMENT_TABLE))


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, table_path(data_dir, LANDING_TABLE))


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return stock(spark, data_dir), segment_table(spark, data_dir)


def _out(spark: SparkSession, name: str, output: str | None, last: str = "") -> str:
    """Where a run writes; ``last`` names the last of several tables."""
    return reports.next_version(spark, output, last) if output else fresh_path(spark, name)


# Readers.

def read_stock_table(spark, data_dir):
    return stock(spark, data_dir)


def read_segment_table(spark, data_dir):
    return segment_table(spark, data_dir)


def load_csv_tables(spark, stock_csv: str, segment_csv: str, output: str | None = None):
    """Load both tables from comma-separated files into Parquet tables, from which every
    job here can run; return the stock table. Wrong headers or values stop the load."""
    out = _out(spark, "csv_tables", output, last=f"{STOCK_TABLE}.parquet")
    reports.write_table(read_segments(spark, segment_csv, fmt="csv"), table_path(out, SEGMENT_TABLE))
    return reports.write_table(read_stock(spark, stock_csv, fmt="csv"), table_path(out, STOCK_TABLE))


# Reports over stock and segments.

def unified_stock(spark, data_dir, output: str | None = None):
    """Write the unified base table and return it."""
    return reports.write_table(segments.unified_stock(*_both(spark, data_dir)), _out(spark, "unified_stock", output))


def unified_stock_as_of(spark, data_dir):
    return segments.unified_stock_as_of(*_both(spark, data_dir))


def segment_coverage(spark, data_dir):
    return segments.segment_coverage(*_both(spark, data_dir))


def approx_segment_coverage(spark, data_dir):
    return segments.approx_segment_coverage(*_both(spark, data_dir))


def unsegmented_share(spark, data_dir):
    return segments.unsegmented_share(*_both(spark, data_dir))


def sku_match_counts(spark, data_dir):
    return segments.sku_match_counts(*_both(spark, data_dir))


def segment_mix_by_site(spark, data_dir):
    return segments.segment_mix_by_site(*_both(spark, data_dir))


def latest_segment(spark, data_dir):
    return segments.latest_segment(segment_table(spark, data_dir))


def segment_tie_conflicts(spark, data_dir):
    return segments.segment_tie_conflicts(segment_table(spark, data_dir))


def segment_versions_scd(spark, data_dir, output: str | None = None):
    """Write the versioned segment dimension and return it."""
    scd = segments.segment_versions_scd(segment_table(spark, data_dir))
    return reports.write_table(scd, _out(spark, "segment_versions_scd", output))


def segment_changes(spark, data_dir):
    return segments.segment_changes(segment_table(spark, data_dir))


def load_segment_history(spark, data_dir, output: str | None = None):
    """Write the clean segment history and its quarantine; return the clean table."""
    out = _out(spark, "segment_history", output, last="clean")
    raw = segment_table(spark, data_dir)
    reports.write_table(segments.quarantined_segments(raw), os.path.join(out, "quarantine"))
    return reports.write_table(segments.clean_segment_history(raw), os.path.join(out, "clean"))


def repair_segment_keys(spark, data_dir, output: str | None = None):
    """Write the segment history with its mistyped keys repaired; return the keys that were lost."""
    out = _out(spark, "repaired_segments", output, last=SEGMENT_TABLE)
    raw = segment_table(spark, data_dir)
    lost = reports.write_table(key_repair.lost_keys(raw, stock(spark, data_dir)), os.path.join(out, "lost_keys"))
    reports.write_table(key_repair.repaired_history(raw, lost), os.path.join(out, SEGMENT_TABLE))
    return lost


def stockout_by_segment(spark, data_dir):
    return stockouts.stockout_by_segment(*_both(spark, data_dir))


def stockout_by_segment_last_day(spark, data_dir):
    return stockouts.stockout_by_segment_last_day(*_both(spark, data_dir))


def stockout_by_site_segment(spark, data_dir):
    return stockouts.stockout_by_site_segment(*_both(spark, data_dir))


def daily_stockout_trend(spark, data_dir):
    return stockouts.daily_stockout_trend(*_both(spark, data_dir))


def monthly_stockout_by_segment(spark, data_dir):
    return stockouts.monthly_stockout_by_segment(*_both(spark, data_dir))


def stockout_cost_by_site(spark, data_dir):
    return stockouts.stockout_cost_by_site(*_both(spark, data_dir))


def critical_stockouts(spark, data_dir, segment: str = "A"):
    return stockouts.critical_stockouts(*_both(spark, data_dir), segment=segment)


def stockout_history(spark, data_dir):
    return stockouts.stockout_history(*_both(spark, data_dir))


def stockout_episodes(spark, data_dir):
    return stockouts.stockout_episodes(stock(spark, data_dir))


def stockout_recovery_time(spark, data_dir):
    return stockouts.stockout_recovery_time(*_both(spark, data_dir))


def stockout_duration_curve(spark, data_dir):
    return shortages.stockout_duration_curve(*_both(spark, data_dir))


def network_stockouts(spark, data_dir):
    return shortages.network_stockouts(stock(spark, data_dir, clean=False))


def longest_stockout_episodes(spark, data_dir, k: int = 10):
    return stockouts.longest_stockout_episodes(*_both(spark, data_dir), k=k)


def critical_open_stockouts(spark, data_dir):
    return stockouts.critical_open_stockouts(*_both(spark, data_dir))


def stockout_pareto_skus(spark, data_dir):
    return stockouts.stockout_pareto_skus(stock(spark, data_dir))


def approx_top_stockout_skus(spark, data_dir, k: int = 100):
    return stockouts.approx_top_stockout_skus(stock(spark, data_dir), k=k)


def top_stockout_series_per_site(spark, data_dir, k: int = 20):
    return stockouts.top_stockout_series_per_site(*_both(spark, data_dir), k=k)


def unclassified_series_backlog(spark, data_dir):
    return stockouts.unclassified_series_backlog(*_both(spark, data_dir))


# Per-series operators over stock alone.

def flag_stockouts(spark, data_dir):
    return series.flag_stockouts(stock(spark, data_dir))


def episode_starts(spark, data_dir):
    return series.episode_starts(stock(spark, data_dir))


def episode_starts_strict(spark, data_dir):
    return series.episode_starts_strict(stock(spark, data_dir))


def stock_changes(spark, data_dir):
    return series.stock_changes(stock(spark, data_dir))


def stockout_summary(spark, data_dir):
    return series.stockout_summary(stock(spark, data_dir))


def stock_by_series(spark, data_dir, table: str | None = None, buckets: int | None = None):
    """Save the stock table by series, for reports without a shuffle, and return it. Without a name for it, it is
    saved below the checkpoint folder."""
    path = None if table else fresh_path(spark, "stock_by_series")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return save_by_series(stock(spark, data_dir), table or os.path.basename(path).replace("-", "_"), buckets, path)


def current_stock(spark, data_dir):
    return series.current_stock(stock(spark, data_dir))


def current_status(spark, data_dir):
    return series.current_status(stock(spark, data_dir))


def last_day_snapshot(spark, data_dir):
    return series.last_day_snapshot(stock(spark, data_dir, clean=False))


def mean_consumption(spark, data_dir):
    return series.mean_consumption(stock(spark, data_dir))


def stale_series(spark, data_dir):
    return series.stale_series(stock(spark, data_dir))


# Replenishment.

def days_of_cover(spark, data_dir):
    return replenishment.days_of_cover(stock(spark, data_dir))


def reorder_point(spark, data_dir):
    return replenishment.reorder_point(*_both(spark, data_dir))


def sku_spread(spark, data_dir):
    return replenishment.sku_spread(stock(spark, data_dir))


def replenishment_action(spark, data_dir):
    return replenishment.replenishment_action(*_both(spark, data_dir))


def redistribution_signal(spark, data_dir):
    return replenishment.redistribution_signal(stock(spark, data_dir))


def replenishment_plan(spark, data_dir):
    return replenishment.replenishment_plan(*_both(spark, data_dir))


def replenishment_plan_excess30(spark, data_dir):
    return replenishment.replenishment_plan_excess30(*_both(spark, data_dir))


def redistribution_by_cover(spark, data_dir):
    return replenishment.redistribution_by_cover(*_both(spark, data_dir))


def replenishment_plan_as_of(spark, data_dir, as_of=None):
    return replenishment.replenishment_plan_as_of(*_both(spark, data_dir), as_of=as_of)


def transfer_candidates(spark, data_dir):
    return replenishment.transfer_candidates(replenishment.plan_rows(*_both(spark, data_dir)))


def transfer_allocation(spark, data_dir):
    return transfers.transfer_allocation(series.segmented_series(*_both(spark, data_dir)))


def _kept(df: DataFrame) -> DataFrame:
    """A table of one row per series that several results are made from, worked out once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def supply_plan(spark, data_dir, output: str | None = None):
    """Write the transfer orders and the purchase list; return the plan of both per item."""
    out = _out(spark, "supply_plan", output, last="purchases")
    sites = _kept(series.segmented_series(*_both(spark, data_dir)))
    reports.write_table(transfers.transfer_allocation(sites), os.path.join(out, "transfers"))
    plan = transfers.supply_plan(sites)
    reports.write_table(plan.where("purchase_quantity > 0").select("sku", "purchase_quantity"), os.path.join(out, "purchases"))
    return plan


def cheapest_transfers(spark, data_dir, output: str | None = None):
    """Write the transfers that cost the least freight; return what they move and cost per item."""
    sites = _kept(series.series_summary(stock(spark, data_dir)))
    found = freight.cheapest_transfers(sites, spark.read.parquet(table_path(data_dir, RATE_TABLE)))
    return freight.transfer_costs(reports.write_table(found, _out(spark, "cheapest_transfers", output)), sites)


def segment_suggestion(spark, data_dir):
    return suggestions.segment_suggestion(*_both(spark, data_dir))


def inventory_kpis(spark, data_dir):
    return replenishment.inventory_kpis(replenishment.plan_rows(*_both(spark, data_dir)))


def replenishment_summary(spark, data_dir):
    return replenishment.replenishment_summary(replenishment.plan_rows(*_both(spark, data_dir)))


def approx_cover_quantiles(spark, data_dir):
    return replenishment.approx_cover_quantiles(replenishment.plan_rows(*_both(spark, data_dir)))


# Movements.

def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, MOVEMENT_TABLE))


def demand_fill_rate(spark, data_dir):
    return demand.demand_fill_rate(movements(spark, data_dir), segment_table(spark, data_dir))


def segment_from_requests(spark, data_dir):
    return criticality.segment_from_requests(movements(spark, data_dir), segment_table(spark, data_dir))


def demand_forecast(spark, data_dir, horizon: int = 28):
    return demand.demand_forecast(movements(spark, data_dir), horizon)


def replenishment_replay(spark, data_dir):
    return replay.replenishment_replay(stock(spark, data_dir, clean=False), movements(spark, data_dir))


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, ORDER_TABLE))


def order_fulfilment(spark, data_dir, output: str | None = None):
    """Write what arrived without an order; return what each order received."""
    both = purchase_orders(spark, data_dir), movements(spark, data_dir)
    reports.write_table(orders.unordered_receipts(*both), _out(spark, "unordered_receipts", output))
    return orders.order_fulfilment(*both)


def order_arrival_forecast(spark, data_dir):
    return orders.order_arrival_forecast(purchase_orders(spark, data_dir), movements(spark, data_dir))


def supplier_performance(spark, data_dir):
    return suppliers.supplier_performance(purchase_orders(spark, data_dir), movements(spark, data_dir))


def stockout_causes(spark, data_dir):
    return causes.stockout_causes(stock(spark, data_dir, clean=False), segment_table(spark, data_dir),
                                  purchase_orders(spark, data_dir), movements(spark, data_dir))


def stock_reconciliation(spark, data_dir):
    return reconciliation.stock_reconciliation(stock(spark, data_dir, clean=False), movements(spark, data_dir))


# Data quality.

def input_quality(spark, data_dir):
    return quality.input_quality(stock(spark, data_dir, clean=False), segment_table(spark, data_dir))


def implausible_balances(spark, data_dir, output: str | None = None):
    """Write the stock table without balances that cannot be true; return those held back."""
    out = _out(spark, "plausible_stock", output, last=STOCK_TABLE)
    rows = stock(spark, data_dir, clean=False)
    judged = outliers.judged_balances(rows, _kept(outliers.usual_levels(rows)))
    held = reports.write_table(judged.where("implausible").drop("implausible"), os.path.join(out, "held_back"))
    reports.write_table(judged.where("not implausible").drop("implausible", "usual_level", "level_of"), os.path.join(out, STOCK_TABLE))
    return held


def duplicate_snapshot_keys(spark, data_dir):
    return quality.duplicate_snapshot_keys(stock(spark, data_dir, clean=False))


def site_freshness(spark, data_dir):
    return quality.site_freshness(stock(spark, data_dir))


def dedupe_stock_snapshots(spark, data_dir, output: str | None = None):
    """Write the snapshot table with one row per item, site and day; return it."""
    deduped = quality.dedupe_stock_snapshots(stock(spark, data_dir, clean=False))
    return reports.write_table(deduped, _out(spark, "stock_dedup", output))


# Deliveries.

def landing_rejects(spark, data_dir):
    return deliveries.landing_rejects(landing(spark, data_dir))


def delivery_file_summary(spark, data_dir):
    return deliveries.delivery_file_summary(landing(spark, data_dir))


def restatement_diffs(spark, data_dir):
    return deliveries.restatement_diffs(stock(spark, data_dir, clean=False), landing(spark, data_dir))


def ingest_stock_deliveries(spark, data_dir, output: str | None = None):
    """Quarantine rejected lines, upsert the valid delivered balances into the
    snapshot table and return the merged table.

    The first run below ``output`` merges into the stock table and writes all of it. Later ones
    merge into what :func:`merged_stock` returns and write only the days that they deliver; every thirtieth writes
    the whole table again. Loading the same deliveries again changes nothing.
    """
    output = output or fresh_path(spark, "stock_ingest")
    versions = complete_versions(spark, output, STOCK_TABLE)
    whole = not versions or len(versions) >= 30
    raw_landing = landing(spark, data_dir)
    winners = _kept(deliveries.winning_lines(raw_landing))
    before = merged_stock(spark, output) if versions else stock(spark, data_dir, clean=False)
    if not whole:
        before = before.join(winners.select("stock_date").distinct(), "stock_date", "left_semi")
    out = reports.next_version(spark, output, STOCK_TABLE, mark=WHOLE if whole else "")
    reports.write_table(deliveries.landing_rejects(raw_landing), os.path.join(out, "quarantine"))
    reports.write_table(deliveries.merge_deliveries(before, winners), os.path.join(out, STOCK_TABLE))
    return merged_stock(spark, output)


def merged_stock(spark: SparkSession, output: str) -> DataFrame:
    """The snapshot table that :func:`ingest_stock_deliveries` keeps below ``output``: each day from the last run that wrote it."""
    return newest_rows(spark, output, ["stock_date"], few_keys=True, inside=STOCK_TABLE)


# Batch entry points.

def daily_inventory_reports(spark, data_dir, output: str | None = None):
    """Write the unified base and the five reports as tables and CSV."""
    return reports.daily_inventory_reports(spark, *_both(spark, data_dir), output or fresh_path(spark, "daily_reports"))


def export_report_csv(spark, data_dir, report: str = "stockout_by_segment", output: str | None = None):
    """Export one daily report as CSV and return the rows read back."""
    build = reports.report_builders()[report]
    return reports.export_csv(build(*_both(spark, data_dir)), _out(spark, f"csv_{report}", output))
