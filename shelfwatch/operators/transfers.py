"""Moving stock between sites of the same item, and buying what is still missing.

Every site should hold ``target_days`` of its consumption. A series below that has a
need, one above it a surplus. Per item, donors are served largest surplus first and short
sites by urgency (critical segment first, then the other segments in label order, then the
larger need). Allocating from the current donor to the current short site until one of them
runs out, and repeating, is the same as laying cumulative supply and cumulative need on one
line and giving each (donor, short) pair the length of their overlap. That is how it is
computed, in one pass over each item's series: running sums put every donor's and every
short site's end on the line, and each stretch between two neighbouring ends belongs to the
first donor and the first short site ending at or after it. Work per item grows with its
number of sites, never with donors times short sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY
from shelfwatch.functions.policy import DEFAULT_POLICY, Policy

TARGET_DAYS = 15.0
LEAST = 1e-6  # units; less counts as nothing


def site_balances(series: DataFrame, target_days: float = TARGET_DAYS) -> DataFrame:
    """``series`` with ``short_need`` and ``donor_surplus`` against ``target_days`` of consumption.

    ``series`` has one row per item and site with ``current_stock`` and the unrounded
    ``mean_consumption`` (NULL: nothing is consumed). Series without a sku, a site or a known
    current stock are left out.
    """
    over = F.col("current_stock") - target_days * F.coalesce("mean_consumption", F.lit(0.0))
    amount = lambda c: F.when(c >= LEAST, c).otherwise(0.0)
    return series.dropna(subset=[*SERIES_KEY, "current_stock"]).withColumns(
        {"short_need": amount(-over), "donor_surplus": amount(over)})


def transfer_allocation(series: DataFrame, target_days: float = TARGET_DAYS, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quantities to move: ``sku, donor_site, short_site, short_segment, quantity, short_need, donor_surplus``.

    ``series`` is as in :func:`site_balances`, with each series' ``segment``. A need is filled only as
    far as the item's surplus reaches.
    """
    sites = site_balances(series, target_days)
    by_sku = Window.partitionBy("sku")
    upto_here = (Window.unboundedPreceding, Window.currentRow)
    # A donor counts with what the item needs at most: one huge balance must not blur the small sums.
    sites = sites.withColumn("_useful", F.least("donor_surplus", F.sum("short_need").over(by_sku)))
    urgency = F.when(F.col("segment") == policy.critical_segment, 0).otherwise(1)
    need_order = by_sku.orderBy(F.col("short_need") == 0, urgency, "segment", F.desc("short_need"), "site").rowsBetween(*upto_here)
    donor_order = by_sku.orderBy(F.desc("donor_surplus"), "site").rowsBetween(*upto_here)
    donor = F.struct(F.col("site").alias("donor_site"), "donor_surplus")
    short = F.struct(F.col("site").alias("short_site"), F.col("segment").alias("short_segment"), "short_need")
    is_need = F.col("short_need") > 0
    ends = sites.select("sku", is_need.alias("_is_need"), F.when(~is_need, donor).alias("_d"), F.when(is_need, short).alias("_n"), "_useful",
                        F.when(is_need, F.sum("short_need").over(need_order)).otherwise(F.sum("_useful").over(donor_order)).alias("_pos"))
    ends = ends.where("_is_need or _useful > 0")
    line = by_sku.orderBy("_pos", "_is_need")
    # Read backwards, what lies ahead is what came before: a running value, not a new scan for each row.
    ahead = by_sku.orderBy(F.desc("_pos"), F.desc("_is_need")).rowsBetween(*upto_here)
    stretches = ends.select(
        "sku", (F.col("_pos") - F.coalesce(F.lag("_pos").over(line), F.lit(0.0))).alias("_len"),
        F.last("_d", ignorenulls=True).over(ahead).alias("_d"), F.last("_n", ignorenulls=True).over(ahead).alias("_n"))
    moved = stretches.where("_d is not null and _n is not null").groupBy("sku", "_d", "_n").agg(F.sum("_len").alias("quantity"))
    return moved.where(F.col("quantity") >= LEAST).select(
        "sku", "_d.donor_site", "_n.short_site", "_n.short_segment", "quantity", "_n.short_need", "_d.donor_surplus")


def supply_plan(series: DataFrame, target_days: float = TARGET_DAYS, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per item with a short site: what its sites need, what transfers cover and what must be bought.

    Output: ``sku, short_sites, critical_short_sites, total_need, transfer_quantity, purchase_quantity``.
    Stock moves before any is bought, so the transfers of :func:`transfer_allocation` add up to
    ``transfer_quantity``.
    """
    is_short = F.col("short_need") > 0
    items = site_balances(series, target_days).groupBy("sku").agg(
        F.count_if(is_short).alias("short_sites"),
        F.count_if(is_short & (F.col("segment") == policy.critical_segment)).alias("critical_short_sites"),
        F.sum("short_need").alias("total_need"), F.sum("donor_surplus").alias("_surplus"))
    moved = F.least("total_need", "_surplus")
    rest = F.col("total_need") - moved
    return items.where("short_sites > 0").select(
        "sku", "short_sites", "critical_short_sites", "total_need", moved.alias("transfer_quantity"),
        F.when(rest >= LEAST, rest).otherwise(0.0).alias("purchase_quantity"))
