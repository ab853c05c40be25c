"""Runs of zero balances from a small form of a series' history that can be added to in any order.

A run begins at a zero that does not follow another one. To know that, it is enough to know which
kinds of balance each day has: unknown or negative, zero, positive, in series order. These are three bits a day,
so that one number holds a period of 20 days. Rows that arrive later, for whatever day, only
set more bits: parts of a history are combined with a bitwise or, and no row has to be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, is_zero
from shelfwatch.operators.series import copies_of

PERIOD = 20
ZEROS = sum(2 << 3 * day for day in range(PERIOD))


def period_levels(stock: DataFrame) -> DataFrame:
    """One row per series and period: ``levels`` (its bits), ``row_count`` and ``stockout_days``."""
    day, zero, n = F.unix_date("stock_date"), is_zero("on_hand"), copies_of(stock)
    bit = F.coalesce(F.pmod(day, F.lit(PERIOD)), F.lit(0)) * 3 + F.when(zero, 1).when(F.col("on_hand") > 0, 2).otherwise(0)
    return stock.groupBy(*SERIES_KEY, F.floor(day / PERIOD).cast("int").alias("period")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("levels"),
        F.sum(n).alias("row_count"), F.sum(F.when(zero, n).otherwise(0)).alias("stockout_days"))


def combined(levels: DataFrame) -> DataFrame:
    """Parts of the same histories, each from rows of its own, as one."""
    return levels.groupBy(*SERIES_KEY, "period").agg(
        F.bit_or("levels").alias("levels"), F.sum("row_count").alias("row_count"), F.sum("stockout_days").alias("stockout_days"))


def series_counts(stock: DataFrame) -> DataFrame:
    """One row per series: ``row_count`` and ``stockout_days``."""
    n = copies_of(stock)
    return stock.groupBy(*SERIES_KEY).agg(F.sum(n).alias("row_count"), F.sum(F.when(is_zero("on_hand"), n).otherwise(0)).alias("stockout_days"))


def summed_counts(counts: DataFrame) -> DataFrame:
    """Counts of the same series, each from rows of its own, as one."""
    return counts.groupBy(*SERIES_KEY).agg(F.sum("row_count").alias("row_count"), F.sum("stockout_days").alias("stockout_days"))


def _date(day: Column) -> Column:
    return F.date_from_unix_date((F.col("period") * PERIOD + day).cast("int"))


def with_starts(levels: DataFrame) -> DataFrame:
    """``levels`` with ``ends_at_zero`` and the bits of the zeros that begin a run, ``starts``."""
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("period")
    all_, zeros = F.col("levels"), F.col("levels").bitwiseAND(ZEROS)
    others = all_.bitwiseAND(~ZEROS)
    goes_on = F.coalesce(F.lag("ends_at_zero").over(in_order), F.lit(False))
    first = F.when(goes_on, F.lit(0)).otherwise(all_.bitwiseAND(-all_))
    # Added just above a balance, a bit is carried over the days without rows to the next balance.
    next_ = F.bitwise_not(all_) + F.shiftleft(others, 1)
    return levels.withColumn("ends_at_zero", zeros > others).withColumn("starts", first.bitwiseOR(next_).bitwiseAND(zeros))


def start_dates(levels: DataFrame) -> DataFrame:
    """``sku, site, starts``: the days on which each series ran out."""
    begins = lambda day: F.call_function("shiftright", F.col("starts"), day * 3 + 1).bitwiseAND(1) == 1
    days = F.transform(F.filter(F.sequence(F.lit(0), F.lit(PERIOD - 1)), begins), _date)
    dated = with_starts(levels).select(*SERIES_KEY, F.when(F.col("period").isNotNull() & (F.col("starts") != 0), days).alias("days"))
    return dated.groupBy(*SERIES_KEY).agg(F.sort_array(F.flatten(F.collect_list("days"))).alias("starts"))


def zero_history(levels: DataFrame) -> DataFrame:
    """One row per series with what the stock-out reports need of :func:`series_summary`.

    ``current_stock`` is 0 for a series that is out of stock now, else NULL.
    """
    zeros = F.col("levels").bitwiseAND(ZEROS)
    lowest = F.floor(F.bit_count(zeros.bitwiseAND(-zeros) - 1) / 3)
    highest = F.floor((F.length(F.bin(zeros)) - 1) / 3)
    return with_starts(levels).groupBy(*SERIES_KEY).agg(
        F.sum("row_count").alias("row_count"), F.sum("stockout_days").alias("stockout_days"),
        F.min(F.when(zeros != 0, _date(lowest))).alias("first_stockout"),
        F.max(F.when(zeros != 0, _date(highest))).alias("last_stockout"),
        F.sum(F.bit_count("starts")).alias("episode_count"),
        F.max(F.struct("period", "ends_at_zero")).alias("_last"),
    ).withColumn("current_stock", F.when(F.col("_last.ends_at_zero"), F.lit(0.0))).drop("_last")
