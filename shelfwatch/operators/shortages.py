"""Shortages over time: how long they last, and when an item is out everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null, is_zero, ratio
from shelfwatch.operators.quality import dedupe_stock_snapshots
from shelfwatch.operators.segments import attach_segment
from shelfwatch.operators.stockouts import stockout_episodes


def survival(lengths: DataFrame, key: str) -> DataFrame:
    """``lengths`` (``key, days, cases, ended``) with the cases ``at_risk`` at each length and the
    share ``lasting`` longer, a Kaplan-Meier estimate. Cases that have not ended count up to their present length."""
    longest_first = Window.partitionBy(key).orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("cases").over(longest_first))
    lasts = 1 - F.coalesce(ratio(F.col("ended"), F.col("at_risk")), F.lit(0.0))
    return at_risk.withColumn("lasting", F.product(lasts).over(Window.partitionBy(key).orderBy("days")))


def stockout_duration_curve(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Per current segment and length in days: the share of stock-outs that last longer.

    Output: ``segment, days, at_risk, ended, still_out_share``, a Kaplan-Meier estimate. A stock-out
    that is still open counts among those at risk up to its present length, so open ones do not
    make shortages look shorter than they are. Episodes are counted by segment and length first, so
    the running totals go over at most one row for each possible length.
    """
    episodes = attach_segment(stockout_episodes(stock), segments)
    lengths = episodes.groupBy("segment", (F.datediff("end_date", "start_date") + 1).alias("days")).agg(
        F.count("*").alias("cases"), F.count_if(~F.col("ongoing")).alias("ended"))
    return survival(lengths, "segment").where("ended > 0").select("segment", "days", "at_risk", "ended", F.col("lasting").alias("still_out_share"))


def network_stockouts(stock: DataFrame) -> DataFrame:
    """Runs of days on which all sites that hold an item, two or more, are out of it.

    Output: ``sku, start_date, end_date, days, site_count, ongoing``. A balance holds until the day
    before its series' next one, the last on its own day only; of a day's balances the one loaded last
    counts. Each series turns into a few changes (it begins, runs out, is filled, ends), which are
    added up by item and day and followed in one pass, so neither days nor pairs of sites are
    listed. A site that begins or stops reporting does not split a run.
    """
    balances = dedupe_stock_snapshots(stock).dropna(subset=SERIES_KEY).where(finite_or_null("on_hand").isNotNull())
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("stock_date")
    out = is_zero("on_hand").cast("int")
    states = balances.select("sku", "stock_date", out.alias("out"), F.lag(out).over(in_order).alias("before"),
                             F.lead("stock_date").over(in_order).isNull().alias("last"))
    change = lambda day, sites, out: F.struct(day.alias("day"), sites.cast("int").alias("sites"), out.cast("int").alias("out"))
    here = change(F.col("stock_date"), F.col("before").isNull(), F.col("out") - F.coalesce("before", F.lit(0)))
    after = change(F.date_add("stock_date", 1), F.lit(-1), -F.col("out"))
    changes = states.select("sku", F.inline(F.filter(F.array(here, F.when(F.col("last"), after)), lambda c: (c["sites"] != 0) | (c["out"] != 0))))
    days = changes.groupBy("sku", "day").agg(
        F.sum("sites").alias("sites"), F.sum("out").alias("out"), F.count_if(F.col("sites") > 0).alias("begun"))

    by_day = Window.partitionBy("sku").orderBy("day")
    held = days.select("sku", "day", "begun", F.lead("day").over(by_day).alias("next_day"),
                       F.sum("sites").over(by_day).alias("sites"), F.sum("out").over(by_day).alias("out"))
    held = held.withColumn("empty", (F.col("sites") >= 2) & (F.col("sites") == F.col("out")))
    begins = F.col("empty") & ~F.lag("empty", 1, False).over(by_day)
    runs = held.select("*", begins.alias("begins"), F.count_if(begins).over(by_day).alias("run")).where("empty")
    latest = stock.agg(F.max("stock_date")).scalar()
    return runs.groupBy("sku", "run").agg(
        F.min("day").alias("start_date"), F.date_sub(F.max("next_day"), 1).alias("end_date"),
        F.sum(F.when(F.col("begins"), F.col("sites")).otherwise(F.col("begun"))).alias("site_count"),
    ).select("sku", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("days"), "site_count",
             (F.col("end_date") == latest).alias("ongoing"))
