"""Input checks run before reporting: defects, repeated days, freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY
from shelfwatch.operators.key_marks import split_by_marks
from shelfwatch.operators.segments import VALID_SEGMENTS, segment_tie_conflicts

DAY_KEY = ["sku", "site", "stock_date"]


def known_balance() -> Column:
    """The balance, NaN as NULL; an infinite one is kept, as a value that somebody must look into."""
    return F.when(~F.isnan("on_hand"), F.col("on_hand"))


def input_quality(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per named check with its violation count; every check is present.

    Row-level checks share one pass over each table; the key checks each run
    one aggregation over distinct keys. Each part yields one-row counts, and
    the parts are stacked, never joined.
    """
    v = F.col("on_hand")
    stock_rows = stock.agg(
        F.count_if(F.col("sku").isNull() | F.col("site").isNull()).alias("stock_null_key"),
        F.count_if(F.col("stock_date").isNull()).alias("stock_null_date"),
        F.count_if(v.isNull() | F.isnan(v)).alias("stock_null_balance"),
        F.count_if(v < 0).alias("stock_negative_balance"),
    )
    duplicate_days = (
        stock.groupBy(*DAY_KEY).agg(F.count("*").alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("stock_duplicate_day"))
    )
    tied = segment_tie_conflicts(segments).agg(F.count("*").alias("segment_tied_versions"))
    labels = segments.agg(
        F.count_if(F.col("segment").isNotNull() & ~F.col("segment").isin(*VALID_SEGMENTS)).alias("segment_invalid_label")
    )
    orphan = (
        segments.select(*SERIES_KEY).distinct()
        .join(stock.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_anti")
        .agg(F.count("*").alias("segment_without_stock"))
    )
    parts = []
    for df in (stock_rows, duplicate_days, tied, labels, orphan):
        pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(df.selectExpr(f"stack({len(df.columns)}, {pairs}) as (check_name, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("violations").cast("long").alias("violations"))


def split_repeated(stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose item, site and day may occur twice, and those that are surely alone.

    Only hashes of the keys are shuffled for that.
    """
    key = F.xxhash64(*DAY_KEY)
    repeated = stock.groupBy(key.alias("key")).agg(F.count("*").alias("n")).where("n > 1").select("key")
    return split_by_marks(stock, key, repeated)


def duplicate_snapshot_keys(stock: DataFrame) -> DataFrame:
    """Item-site-days with two or more stock rows and whether their balances agree."""
    v = known_balance()
    perhaps, _ = split_repeated(stock)
    return (
        perhaps.groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(v).alias("distinct_balances"),
            F.min(v).alias("min_on_hand"),
            F.max(v).alias("max_on_hand"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter(F.col("row_count") >= 2)
    )


def latest_load_order(value: F.Column) -> F.Column:
    """Sort key whose maximum is the kept row of a day: latest load, then the
    largest balance, NULL and NaN last."""
    return F.struct(
        F.col("loaded_at").alias("t"),
        value.isNotNull().alias("nn"),
        value.alias("v"),
    )


def dedupe_stock_snapshots(stock: DataFrame) -> DataFrame:
    """One row per (sku, site, stock_date): the most recently loaded row.

    A single aggregate over a sort key, combined map-side, so repeated rows of
    one day never travel together. Rows that are alone on their day stay where they are.
    """
    v = known_balance()
    perhaps, alone = split_repeated(stock)
    kept = (
        perhaps.groupBy(*DAY_KEY)
        .agg(F.max(latest_load_order(v)).alias("k"))
        .select("sku", "site", F.col("k.v").alias("on_hand"), "stock_date", F.col("k.t").alias("loaded_at"))
    )
    return alone.select("sku", "site", v.alias("on_hand"), "stock_date", "loaded_at").unionByName(kept)


def site_freshness(stock: DataFrame) -> DataFrame:
    """Per site: rows, latest stock day and load time, late rows and the worst delay.

    The delay of a row is the UTC day of ``loaded_at`` minus its stock date.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(utc_day, F.col("stock_date"))
    return stock.groupBy("site").agg(
        F.count("*").alias("row_count"),
        F.max("stock_date").alias("last_stock_date"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(delay > 1).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )
