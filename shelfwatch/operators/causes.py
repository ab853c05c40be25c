"""Why items ran out: what was on order then, and what other sites still held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null
from shelfwatch.operators.orders import order_fulfilment
from shelfwatch.operators.quality import dedupe_stock_snapshots
from shelfwatch.operators.segments import attach_segment
from shelfwatch.operators.series import groups_in_order
from shelfwatch.operators.stockouts import episodes_of

LATE, UNDER_WAY, NOT_ORDERED = "entrega atrasada", "pedido em andamento", "sem pedido"
UNITS = "decimal(38,9)"


def totals_on_day(asked: DataFrame, changes: DataFrame, key: list[str], totals: list[str]) -> DataFrame:
    """``asked`` with what the ``changes`` of its key add up to by the end of its ``day``.

    Changes are summed by key and day first, then followed in one pass, so there is no range join.
    """
    by_day = changes.groupBy(*key, "day").agg(*(F.sum(c).alias(c) for c in totals))
    so_far = Window.partitionBy(*key).orderBy("day")
    both = asked.withColumn("_asked", F.lit(True)).unionByName(by_day, allowMissingColumns=True)
    return both.withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in totals}).where("_asked").drop("_asked")


def order_changes(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """How many orders of an item and site are open, and how many of them late, as changes by day."""
    dates = orders.select("order_id", "ordered_on", "promised_on")
    done = order_fulfilment(orders, movements).select("order_id", *SERIES_KEY, "completed_on").join(dates, "order_id")
    overdue = F.greatest(F.date_add("promised_on", 1), "ordered_on")
    was_late = F.col("promised_on").isNotNull() & (F.col("completed_on").isNull() | (F.col("completed_on") >= overdue))
    change = lambda day, opened, late: F.struct(day.alias("day"), F.lit(opened).alias("open_orders"), late.alias("late_orders"))
    placed = change(F.col("ordered_on"), 1, F.lit(0))
    passed = change(F.when(was_late, overdue), 0, F.lit(1))
    ended = change(F.col("completed_on"), -1, -was_late.cast("int"))
    return done.select(*SERIES_KEY, F.inline(F.array(placed, passed, ended))).where("day is not null")


def stock_levels(balances: DataFrame) -> DataFrame:
    """The units that all sites hold of an item, as changes by day.

    A balance holds until the series' next one, the last on its own day only. Debts count as nothing.
    """
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("stock_date")
    held = F.least(F.greatest("on_hand", F.lit(0.0)), F.lit(1e15)).cast(UNITS)
    steps = balances.select("sku", "stock_date", held.alias("held"), F.coalesce(F.lag(held).over(in_order), F.lit(0).cast(UNITS)).alias("before"),
                            F.lead("stock_date").over(in_order).isNull().alias("last"))
    change = lambda day, units: F.struct(day.alias("day"), units.cast(UNITS).alias("units_elsewhere"))
    here = change(F.col("stock_date"), F.col("held") - F.col("before"))
    after = change(F.when(F.col("last"), F.date_add("stock_date", 1)), -F.col("held"))
    return steps.select("sku", F.inline(F.array(here, after))).where("day is not null and units_elsewhere != 0")


def stockout_causes(stock: DataFrame, segments: DataFrame, orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Each stock-out with the state of its supply on the day it began.

    Output: ``sku, site, segment, start_date, end_date, ongoing, open_orders, late_orders,
    units_elsewhere, cause``. The cause is a late delivery if an open order was past its promised
    day, else an order under way that was placed too late, else that nothing was on order.
    ``units_elsewhere`` is what other sites held of the item that day: above 0, a transfer could have
    helped. An order is open from its day until the receipts fill it; it may lack a promise,
    and is then never late. Of a day's balances the one loaded last counts; unknown ones are passed over, and
    series without an item or a site are left out.
    """
    balances = dedupe_stock_snapshots(stock).dropna(subset=SERIES_KEY).where(finite_or_null("on_hand").isNotNull())
    # Brought together by series once, for the stock-outs as well as for the levels.
    balances = balances.select(*SERIES_KEY, "stock_date", "on_hand").repartition(*SERIES_KEY)
    begun = episodes_of(groups_in_order(balances.withColumn("copies", F.lit(1)))).select(*SERIES_KEY, F.col("start_date").alias("day"), "end_date", "ongoing")
    ordered = totals_on_day(begun, order_changes(orders, movements), SERIES_KEY, ["open_orders", "late_orders"])
    known = totals_on_day(ordered, stock_levels(balances), ["sku"], ["units_elsewhere"])
    cause = F.when(F.col("late_orders") > 0, LATE).when(F.col("open_orders") > 0, UNDER_WAY).otherwise(NOT_ORDERED)
    return attach_segment(known, segments).select(
        *SERIES_KEY, "segment", F.col("day").alias("start_date"), "end_date", "ongoing", "open_orders", "late_orders",
        F.col("units_elsewhere").cast("double").alias("units_elsewhere"), cause.alias("cause"))
