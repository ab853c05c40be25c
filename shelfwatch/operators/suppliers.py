"""How long suppliers really take, and how often they keep their promises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, ratio
from shelfwatch.operators.orders import order_fulfilment
from shelfwatch.operators.shortages import survival


def supplier_performance(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Per supplier: ``orders, open_orders, due_orders, on_time_share, half_days, most_days``.

    Half of a supplier's orders are complete within ``half_days`` and nine in ten within ``most_days``; NULL
    if that many never were. Open orders count as taking longer than they have been followed, so a supplier that leaves
    orders lying does not look fast. An order is followed to the last movement of its item and site.
    ``due_orders`` are those whose promised day was reached by then, and ``on_time_share`` is the share of them
    complete by that day. Times and promises leave out orders placed before the first movement, of which only
    slow ones can be seen. A NULL supplier is a group of its own.
    """
    first = movements.agg(F.min("moved_on")).scalar()
    followed = movements.groupBy(*SERIES_KEY).agg(F.max("moved_on").alias("until"))
    dates = orders.select("order_id", "ordered_on", "promised_on")
    done = order_fulfilment(orders, movements).join(dates, "order_id").join(followed, SERIES_KEY, "left")
    seen = F.coalesce((F.col("ordered_on") >= first) & (F.col("ordered_on") <= F.col("until")), F.lit(False))
    complete = F.col("completed_on").isNotNull()
    due = seen & (F.col("promised_on") <= F.col("until"))
    days = F.when(seen, F.coalesce("lead_days", F.datediff("until", "ordered_on")))
    lengths = done.groupBy("supplier", days.alias("days")).agg(
        F.count("*").alias("orders"), F.count_if(~complete).alias("open_orders"), F.count_if(seen).alias("cases"), F.count_if(seen & complete).alias("ended"),
        F.count_if(due).alias("due_orders"), F.count_if(due & (F.col("completed_on") <= F.col("promised_on"))).alias("on_time"))
    within = lambda share: F.min(F.when(F.col("lasting") <= 1 - share + 1e-9, F.col("days")))
    return survival(lengths, "supplier").groupBy("supplier").agg(
        *(F.sum(c).alias(c) for c in ("orders", "open_orders", "due_orders")), ratio(F.sum("on_time"), F.sum("due_orders")).alias("on_time_share"),
        within(0.5).alias("half_days"), within(0.9).alias("most_days"))
