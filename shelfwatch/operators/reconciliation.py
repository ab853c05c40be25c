"""Checking recorded balances against the movements between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null
from shelfwatch.operators.quality import dedupe_stock_snapshots

TOLERANCE = 0.001  # units


def stock_reconciliation(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Every pair of neighbouring balances of a series that the movements after the first, up to
    the day of the second, do not explain: ``sku, site, from_date, to_date, opening_balance,
    receipts, issues, closing_balance, difference``.

    Of a day's balances the one loaded last counts; unknown balances are passed over, and
    unknown quantities count as 0. Movements are summed by day, then each day looks up the
    next balance in one pass over its series, so no range join is needed.
    """
    balances = dedupe_stock_snapshots(stock).where(finite_or_null("on_hand").isNotNull()).dropna(subset=SERIES_KEY).select(
        *SERIES_KEY, F.col("stock_date").alias("day"), F.col("stock_date").alias("to_date"), F.col("on_hand").alias("closing_balance"))
    moved = F.coalesce(finite_or_null("quantity"), F.lit(0.0))
    days = movements.where(F.col("kind").isin("entrada", "saida")).dropna(subset=SERIES_KEY).groupBy(*SERIES_KEY, F.col("moved_on").alias("day")).agg(
        F.sum(F.when(F.col("kind") == "entrada", moved).otherwise(0.0)).alias("receipts"),
        F.sum(F.when(F.col("kind") == "saida", moved).otherwise(0.0)).alias("issues"))
    # From the latest day back; a day's balance is the one at its end, so it stands before the day's movements.
    later = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("day"), F.col("to_date").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = balances.unionByName(days, allowMissingColumns=True).withColumn("to_date", F.last("to_date", ignorenulls=True).over(later))
    sums = both.where("to_date is not null").groupBy(*SERIES_KEY, "to_date").agg(
        F.max("closing_balance").alias("closing_balance"),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("receipts", "issues")))
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("to_date")
    pairs = sums.withColumns({"from_date": F.lag("to_date").over(in_order), "opening_balance": F.lag("closing_balance").over(in_order)})
    difference = F.col("closing_balance") - (F.col("opening_balance") + F.col("receipts") - F.col("issues"))
    return pairs.withColumn("difference", difference).where(F.abs("difference") > TOLERANCE).select(
        *SERIES_KEY, "from_date", "to_date", "opening_balance", "receipts", "issues", "closing_balance", "difference")
