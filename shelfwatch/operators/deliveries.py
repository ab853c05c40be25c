"""Loading raw stock deliveries: parse, validate, quarantine, upsert.

Each delivered line carries text fields as received. A line is valid when its
item and site are non-empty after trimming, its balance parses (optional minus
sign, digits, optionally one ``.`` or ``,`` and more digits) and its date is a
real day written ``yyyy-mm-dd`` or ``dd/mm/yyyy``. For each (sku, site,
stock_date) the valid line received last wins (ties: the larger line id), and
it replaces the snapshot rows of that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.key_marks import split_by_marks
from shelfwatch.operators.quality import dedupe_stock_snapshots

DAY_KEY = ["sku", "site", "stock_date"]
RAW_COLUMNS = ["line_id", "file_name", "line_no", "codigo", "projeto", "saldo_em_estoque", "date"]

# Balance text: optional minus sign, digits, optionally a decimal point or comma and digits.
BALANCE_PATTERN = r"^-?[0-9]+([.,][0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_balance(text: F.Column) -> F.Column:
    t = F.trim(text)
    return F.when(t.rlike(BALANCE_PATTERN), F.regexp_replace(t, ",", ".").cast("double"))


def parse_day(text: F.Column) -> F.Column:
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(DMY_DATE_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))
    )


def parse_landing(landing: DataFrame) -> DataFrame:
    """Every delivered line with its parsed ``sku, site, on_hand, stock_date``
    and ``reason``, the first failing check, NULL for a valid line."""
    sku = F.upper(F.trim(F.col("codigo")))
    site = F.trim(F.col("projeto"))
    on_hand = parse_balance(F.col("saldo_em_estoque"))
    day = parse_day(F.col("date"))
    reason = (
        F.when(F.coalesce(sku, F.lit("")) == "", F.lit("empty_sku"))
        .when(F.coalesce(site, F.lit("")) == "", F.lit("empty_site"))
        .when(on_hand.isNull(), F.lit("bad_balance"))
        .when(day.isNull(), F.lit("bad_date"))
    )
    return landing.select(
        *RAW_COLUMNS, "received_at",
        sku.alias("sku"), site.alias("site"), on_hand.alias("on_hand"), day.alias("stock_date"),
        reason.alias("reason"),
    )


def landing_rejects(landing: DataFrame) -> DataFrame:
    """The quarantine: delivered lines that fail validation, with the reason."""
    return parse_landing(landing).filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def winning_lines(landing: DataFrame) -> DataFrame:
    """One row per (sku, site, stock_date) with valid lines: the line received
    last (ties: larger line id), as ``sku, site, on_hand, stock_date,
    loaded_at, line_id``. A max over a sort key, combined map-side."""
    valid = parse_landing(landing).filter(F.col("reason").isNull())
    best = valid.groupBy(*DAY_KEY).agg(
        F.max(F.struct("received_at", "line_id", "on_hand")).alias("w")
    )
    return best.select(
        "sku", "site", F.col("w.on_hand").alias("on_hand"), "stock_date",
        F.col("w.received_at").alias("loaded_at"), F.col("w.line_id").alias("line_id"),
    )


def merge_deliveries(snapshots: DataFrame, winners: DataFrame) -> DataFrame:
    """The snapshot table after the upsert: rows of keys without a valid line
    stay unchanged (repeats kept), and each delivered key holds its winner.

    Only rows that may have a delivered key are shuffled to compare them.
    """
    columns = ["sku", "site", "on_hand", "stock_date", "loaded_at"]
    key = F.xxhash64(*DAY_KEY)
    perhaps, others = split_by_marks(snapshots.select(columns), key, winners.select(key))
    kept = perhaps.join(winners.select(*DAY_KEY), DAY_KEY, "left_anti").select(columns)
    return others.unionByName(kept).unionByName(winners.select(columns))


def ingest_stock_deliveries(snapshots: DataFrame, landing: DataFrame) -> DataFrame:
    """Upsert valid delivered balances into the snapshot table (see :func:`merge_deliveries`).

    Running it again on the same deliveries gives the same table, because the
    winner of a key depends only on the lines, not on the order of loading.
    """
    return merge_deliveries(snapshots, winning_lines(landing))


def delivery_file_summary(landing: DataFrame) -> DataFrame:
    """Per delivered file: lines, valid and rejected lines, arrival span and the
    stock days its valid lines cover."""
    p = parse_landing(landing)
    valid = F.col("reason").isNull()
    return p.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("rejected_lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(F.when(valid, F.col("stock_date"))).alias("min_stock_date"),
        F.max(F.when(valid, F.col("stock_date"))).alias("max_stock_date"),
    )


def restatement_diffs(snapshots: DataFrame, landing: DataFrame) -> DataFrame:
    """For each delivered key that already has snapshot rows: the balance held
    (the latest loaded row) and the balance delivered, and whether it changed."""
    held = dedupe_stock_snapshots(snapshots).select(*DAY_KEY, F.col("on_hand").alias("previous_on_hand"))
    w = winning_lines(landing).select(*DAY_KEY, F.col("on_hand").alias("new_on_hand"), "line_id")
    return w.join(held, DAY_KEY).select(
        *DAY_KEY, "previous_on_hand", "new_on_hand",
        (~F.col("previous_on_hand").eqNullSafe(F.col("new_on_hand"))).alias("changed"),
        "line_id",
    )
