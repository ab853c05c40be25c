"""Purchase orders: which receipts fill them, and when open ones will arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null
from shelfwatch.session import checkpoint_dir

RECEIPT = "entrada"  # the kind of movement that brings parts in
LEAST = 1e-6  # units; less counts as nothing


def _units(c: str = "quantity") -> Column:
    """An amount as a decimal, so that running totals stay exact."""
    return F.least(F.col(c), F.lit(1e15)).cast("decimal(38,9)")


def _usable(df: DataFrame) -> DataFrame:
    return df.dropna(subset=SERIES_KEY).where(finite_or_null("quantity") > 0)


def filled(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Orders and receipts of each item and site on one line of ordered units.

    An order covers the stretch up to ``upto``, its units long. Receipts fill the line from its
    beginning, oldest order first, but never beyond what was ordered by their day; ``filled`` is how far
    they came, ``unordered`` what a receipt brought beyond that. Capping a running total in this way
    takes away the largest excess that it ever had, so running sums and one running minimum do it.
    A series is one item at one site, whose orders and receipts one task can sort.
    """
    key = [F.col(c) for c in SERIES_KEY]
    ordered = _usable(orders).select(*key, F.col("ordered_on").alias("day"), F.col("order_id").alias("id"),
                                     _units().alias("ordered"), F.struct("supplier", "quantity").alias("order"))
    received = _usable(movements.where(F.col("kind") == RECEIPT)).select(
        *key, F.col("moved_on").alias("day"), F.col("movement_id").alias("id"), _units().alias("received"))
    both = ordered.unionByName(received, allowMissingColumns=True)
    w = Window.partitionBy(*SERIES_KEY).orderBy("day", F.col("order").isNull(), "id").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("decimal(38,9)")
    total = lambda c: F.sum(F.coalesce(F.col(c), zero)).over(w).cast("decimal(38,9)")
    line = both.withColumns({"upto": total("ordered"), "all_received": total("received")})
    room = F.when(F.col("order").isNull(), F.col("upto") - F.col("all_received"))
    line = line.withColumn("filled", (F.col("all_received") + F.least(F.coalesce(F.min(room).over(w), zero), zero)).cast("decimal(38,9)"))
    before = F.lag("filled", 1).over(Window.partitionBy(*SERIES_KEY).orderBy("day", F.col("order").isNull(), "id"))
    return line.withColumn("unordered", F.when(
        F.col("order").isNull(), (F.col("received") - F.col("filled") + F.coalesce(before, zero)).cast("double")))


def unordered_receipts(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """What arrived without an order: ``movement_id, sku, site, moved_on, unordered_quantity``."""
    return filled(orders, movements).where(F.col("unordered") >= LEAST).select(
        F.col("id").alias("movement_id"), *SERIES_KEY, F.col("day").alias("moved_on"), F.col("unordered").alias("unordered_quantity"))


def order_fulfilment(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Per order: what it received, when its first units came, when it was complete and after how many days.

    Output: ``order_id, sku, site, supplier, quantity, received_quantity, first_received_on,
    completed_on, lead_days``. Orders and receipts without an item, a site or a finite amount above 0
    are left out. On the line of :func:`filled`, an order's first units come with the first receipt that gets beyond
    its beginning, its last with the first that reaches its end.
    """
    line = filled(orders, movements)
    is_order = F.col("order").isNotNull()
    begin = F.col("upto") - F.col("ordered")
    least = F.lit(LEAST).cast("decimal(38,9)")

    def first_day(place: Column, reached: bool) -> Column:
        """The day of the first receipt that gets to a place on the line, or beyond it."""
        at = F.when(is_order, place).otherwise(F.col("filled"))
        receipt_first = is_order if reached else ~is_order
        w = Window.partitionBy(*SERIES_KEY).orderBy(at.desc(), receipt_first).rowsBetween(Window.unboundedPreceding, 0)
        return F.min(F.when(~is_order, F.col("day"))).over(w)

    got = F.greatest(F.least(F.max("filled").over(Window.partitionBy(*SERIES_KEY)) - begin, F.col("ordered")), F.lit(0)).cast("double")
    found = line.withColumns({"first_received_on": first_day(begin + least, True), "completed_on": first_day(F.col("upto") - least, False),
                              "got": got}).where(is_order)
    return found.select(
        F.col("id").alias("order_id"), *SERIES_KEY, "order.supplier", "order.quantity",
        F.when(F.col("completed_on").isNotNull(), F.col("order.quantity")).when(F.col("got") >= LEAST, F.col("got")).otherwise(0.0).alias("received_quantity"),
        "first_received_on", "completed_on", F.datediff("completed_on", "day").alias("lead_days"))


FEW = 30  # past cases; a median of fewer is not trusted
FAR_DAYS = 20  # a promise further off than this means a long way, such as an import


def order_arrival_forecast(orders: DataFrame, movements: DataFrame, looks: int = 35, every_days: int = 5) -> DataFrame:
    """When each open order is expected to be complete: ``order_id, sku, site, supplier, promised_on, expected_on``.

    The forecast looks back from ``looks`` past days, ``every_days`` apart, at the orders that were open
    then, and takes the median of the days that they still needed, among those alike in three things: how long
    they had been open, how far off their promise was when they were placed, and how long the item's last
    order at that site had taken. An item whose deliveries go missing stays late, which no supplier's average
    shows. Where fewer than ``FEW`` cases are alike, the first two decide, then all cases. Every open order gets a
    date after the latest movement and not before its own day.
    """
    latest = F.coalesce(movements.agg(F.max("moved_on")).scalar(), orders.agg(F.max("ordered_on")).scalar())
    promises = orders.dropna(subset=SERIES_KEY).select("order_id", "ordered_on", "promised_on")
    done = order_fulfilment(orders, movements).join(promises, "order_id").withColumn("latest", latest)
    far = F.coalesce(F.datediff("promised_on", "ordered_on") > FAR_DAYS, F.lit(False))
    looked = F.transform(F.sequence(F.lit(2), F.lit(looks + 1)), lambda i: F.date_sub("latest", i * every_days))
    open_then = F.filter(looked, lambda d: (d >= F.col("ordered_on")) & (d < F.col("completed_on")))
    is_open = F.col("completed_on").isNull()
    cases = done.select("*", F.explode(F.when(is_open, F.array("latest")).otherwise(open_then)).alias("day")).select(
        *SERIES_KEY, "day", far.alias("far"), F.datediff("day", "ordered_on").alias("age"), F.datediff("completed_on", "day").alias("left"),
        F.when(is_open, F.struct("order_id", "supplier", "promised_on", "ordered_on")).alias("order"), F.lit(None).cast("int").alias("took"))
    ends = done.where(~is_open).select(*SERIES_KEY, F.col("completed_on").alias("day"), F.col("lead_days").alias("took"), "ordered_on")
    known = Window.partitionBy(*SERIES_KEY).orderBy("day", F.col("age").isNotNull(), "ordered_on").rowsBetween(Window.unboundedPreceding, 0)
    of_size = lambda days: F.floor(F.log2(F.greatest(days, F.lit(1)) / 4.0)).cast("int")
    cases = cases.unionByName(ends, allowMissingColumns=True).withColumn("took", F.last("took", ignorenulls=True).over(known)).where("age is not null")
    cases = cases.select("*", F.greatest(of_size(F.col("age")), F.lit(0)).alias("open_class"),
                         F.coalesce(of_size(F.col("took")), F.lit(-9)).alias("took_class"))
    checkpoint_dir(orders.sparkSession)
    cases = cases.checkpoint()  # a few rows for each order, read by each median below

    def medians(*alike: str) -> DataFrame:
        name = f"left_{len(alike)}"
        table = cases.where("order is null").groupBy(*alike).agg(F.median("left").alias(name), F.count("*").alias("n"))
        return table.where(F.col("n") >= (FEW if alike else 1)).drop("n")

    waiting = cases.where("order is not null")
    for alike in (("open_class", "far", "took_class"), ("open_class", "far")):
        waiting = waiting.join(medians(*alike), list(alike), "left")
    left = F.coalesce("left_3", "left_2", medians().scalar(), F.datediff("order.promised_on", "day"), F.lit(1))
    expected = F.date_add(F.greatest("day", "order.ordered_on"), F.greatest(F.ceil(left), F.lit(1)).cast("int"))
    return waiting.select("order.order_id", *SERIES_KEY, "order.supplier", "order.promised_on", expected.alias("expected_on"))
