"""Replenishment and redistribution signals per item and site.

Consumption is estimated from the stock series alone, as the mean size of its
balance drops; cover is current stock divided by that consumption. Both are
rounded to 2 decimals and the rules compare the rounded cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, is_zero, lookup, pct, round_half_away, rounded_mean, whole_quotient
from shelfwatch.functions.policy import DEFAULT_POLICY, DEFAULT_REORDER, Labels, Policy, ReorderPolicy
from shelfwatch.operators.series import current_stock, segmented_series, series_summary

PLAN_COLUMNS = [
    "sku", "site", "segment", "current_stock", "mean_consumption", "cover_days",
    "replenishment_action", "redistribution_signal",
]


def _cover(current: Column, m: Column) -> tuple[Column, Column]:
    """Rounded consumption (0 without drops) and rounded cover (NULL without drops).

    Cover is ``current * drop_count / drop_total``, which equals ``current / m``,
    in decimals and rounded once, from the full quotient: an exact half (0.4 of
    stock over drops summing 3.2 in 11 steps is 1.375) rounds up, and 1.3749996
    rounds down. Stock or drops too large or too small for the decimals divide as doubles.
    """
    times = lambda n: F.lit(n).cast("decimal(3,0)")
    total = F.col("drop_total").cast("decimal(33,9)")
    held = F.abs(current).try_cast("decimal(20,9)") * F.col("drop_count").cast("decimal(12,0)")
    exact = F.signum(current) * whole_quotient(held * times(200) + total, total * times(2)) / 100
    cover = F.when((total > 0) & held.isNotNull(), exact).otherwise(round_half_away(F.try_divide(current, m), 2))
    return round_half_away(F.coalesce(m, F.lit(0.0)), 2), F.when(m.isNotNull(), cover)


def days_of_cover(stock: DataFrame) -> DataFrame:
    """Per series: ``current_stock``, rounded ``mean_consumption`` and ``cover_days``.

    Cover divides by the unrounded consumption; negative stock gives negative
    cover, and no drop or a NULL current stock gives NULL cover. A series with a
    NULL sku or site has no consumption.
    """
    s = series_summary(stock)
    mean, cover = _cover(F.col("current_stock"), keyed_consumption())
    return s.select(*SERIES_KEY, "current_stock", mean.alias("mean_consumption"), cover.alias("cover_days"))


def reorder_point(stock: DataFrame, segments: DataFrame, policy: ReorderPolicy = DEFAULT_REORDER) -> DataFrame:
    """Per series: safety stock, reorder point and whether to order now.

    Daily consumption and its spread are the mean and sample deviation of the
    balance drops. Over a lead time of ``L`` days the safety stock is
    ``z * deviation * sqrt(L)``, with ``z`` the service factor of the series'
    current segment, and the reorder point is ``mean * L`` plus that safety
    stock. A series with fewer than two drops has no measurable spread, so its
    safety stock, reorder point and ``order_now`` are NULL; ``order_now`` is
    true when the current stock is at or below the reorder point. Quantities
    are rounded to 2 decimals from the unrounded parts.

    The drop statistics come from the same single pass over the series as the
    other per-series metrics; the segment join meets one row per series.
    """
    s = segmented_series(stock, segments)
    lead = float(policy.lead_time_days)
    z = lookup(F.col("segment"), {k: float(v) for k, v in policy.service_z.items()}, float(policy.default_z))
    safety = z * F.col("drop_stddev") * F.lit(lead ** 0.5)
    # Mean drop times the lead time, as total x lead / count from the exact total.
    lead_use = F.coalesce(F.try_divide(F.col("drop_total").cast("double") * F.lit(lead), F.col("drop_count").cast("double")),
                          F.col("mean_consumption") * lead)
    rop = round_half_away(lead_use + safety, 2)
    return s.select(
        *SERIES_KEY, "segment", "current_stock",
        F.col("drop_count").cast("long").alias("drop_count"),
        round_half_away(F.col("mean_consumption"), 2).alias("mean_consumption"),
        round_half_away(F.col("drop_stddev"), 2).alias("consumption_stddev"),
        round_half_away(safety, 2).alias("safety_stock"),
        rop.alias("reorder_point"),
        (F.col("current_stock") <= rop).alias("order_now"),
    )


def sku_spread(stock: DataFrame) -> DataFrame:
    """Per SKU (NULL a value): highest and lowest current stock over its sites."""
    return current_stock(stock).groupBy("sku").agg(
        F.max("current_stock").alias("sku_max_stock"),
        F.min("current_stock").alias("sku_min_stock"),
    )


def action_rule(current: Column, cover: Column, segment: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The replenishment action: the first matching rule wins.

    Empty critical stock is urgent, other empty stock immediate; positive stock
    without consumption has no history; then cover below ``urgent_days`` is
    urgent, cover up to ``monitor_days`` is watched, cover above
    ``excess_days`` is excess, and anything else (NULL stock, negative stock
    without drops included) counts as healthy.
    """
    return (
        F.when(is_zero(current) & (segment == F.lit(policy.critical_segment)), F.lit(Labels.URGENT))
        .when(is_zero(current), F.lit(Labels.IMMEDIATE))
        .when(cover.isNull() & (current > 0), F.lit(Labels.NO_HISTORY))
        .when(cover < policy.urgent_days, F.lit(Labels.URGENT))
        .when(cover.between(policy.urgent_days, policy.monitor_days), F.lit(Labels.MONITOR))
        .when(cover > policy.excess_days, F.lit(Labels.EXCESS))
        .otherwise(F.lit(Labels.HEALTHY))
    )


def donor_rule(current: Column, cover: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The transfer signal.

    With the ``units`` basis a series is a donor when its SKU is known, the
    SKU's highest current stock over its sites exceeds ``donor_units``, its
    lowest is exactly 0, and this series holds the highest; all tied sites are
    flagged. The extremes come from a window over the SKU's series, one row per
    site, so no self-join is needed. With the ``cover`` basis any series with
    more than ``donor_cover_days`` of cover is a donor.
    """
    if policy.donor_basis == "cover":
        flag = F.coalesce(cover > policy.donor_cover_days, F.lit(False))
    else:
        by_sku = Window.partitionBy("sku")
        hi = F.max(current).over(by_sku)
        lo = F.min(current).over(by_sku)
        flag = F.coalesce(
            F.col("sku").isNotNull() & (hi > policy.donor_units) & (lo == 0) & (current == hi), F.lit(False)
        )
    return F.when(flag, F.lit(Labels.DONOR)).otherwise(F.lit(Labels.NO_DONOR))


def _plan_base(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Series with current segment, stock, consumption and cover.

    A series with a NULL sku or site cannot be matched by key to its
    consumption, so it shows consumption 0 and NULL cover.
    """
    return _plan_base_of(segmented_series(stock, segments))


def keyed_consumption() -> Column:
    """A series' mean consumption; NULL where its sku or site is, as it then belongs to no one series."""
    return F.when(F.col("sku").isNotNull() & F.col("site").isNotNull(), F.col("mean_consumption"))


def _plan_base_of(s: DataFrame) -> DataFrame:
    mean, cover = _cover(F.col("current_stock"), keyed_consumption())
    return s.select(*SERIES_KEY, "segment", "current_stock", mean.alias("mean_consumption"), cover.alias("cover_days"))


def replenishment_plan(stock: DataFrame, segments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per series: segment, current stock, consumption, cover, action and transfer signal.

    Sorted by action, signal, segment, sku and site, as the label text sorts.
    """
    return replenishment_plan_of(segmented_series(stock, segments), policy)


def replenishment_plan_of(series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`replenishment_plan` from a :func:`segmented_series` table."""
    return _plan_rows_of(series, policy).orderBy("replenishment_action", "redistribution_signal", "segment", "sku", "site")


def plan_rows(stock: DataFrame, segments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`replenishment_plan` in no order, for reports that go on to group or join it."""
    return _plan_rows_of(segmented_series(stock, segments), policy)


def _plan_rows_of(series: DataFrame, policy: Policy) -> DataFrame:
    base = _plan_base_of(series)
    return base.select(
        *SERIES_KEY, "segment", "current_stock", "mean_consumption", "cover_days",
        action_rule(F.col("current_stock"), F.col("cover_days"), F.col("segment"), policy).alias("replenishment_action"),
        donor_rule(F.col("current_stock"), F.col("cover_days"), policy).alias("redistribution_signal"),
    )


def replenishment_plan_excess30(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """The plan with excess stock above 30 days of cover instead of 45."""
    return replenishment_plan(stock, segments, Policy(excess_days=30.0))


def redistribution_by_cover(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """The plan with donors chosen as any series with more than 20 days of cover."""
    return replenishment_plan(stock, segments, Policy(donor_basis="cover"))


def replenishment_plan_as_of(stock: DataFrame, segments: DataFrame, as_of=None,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The plan as computed on day ``as_of`` (default: the latest stock date),
    using only stock rows and segment versions known by then."""
    if as_of is None:
        day = stock.agg(F.max("stock_date")).scalar()
    else:
        day = F.lit(as_of).cast("date")
    return replenishment_plan(
        stock.filter(F.col("stock_date") <= day),
        segments.filter(F.col("ingested_on").cast("date") <= day),
        policy,
    )


def replenishment_action(stock: DataFrame, segments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per series: segment, current stock, cover and the replenishment action."""
    base = _plan_base(stock, segments)
    return base.select(
        *SERIES_KEY, "segment", "current_stock", "cover_days",
        action_rule(F.col("current_stock"), F.col("cover_days"), F.col("segment"), policy).alias("replenishment_action"),
    )


def redistribution_signal(stock: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per series: current stock and whether it is the donor site of its SKU."""
    cur = current_stock(stock)
    return cur.select(
        *SERIES_KEY, "current_stock",
        donor_rule(F.col("current_stock"), F.lit(None).cast("double"), policy).alias("redistribution_signal"),
    )


def transfer_candidates(plan: DataFrame) -> DataFrame:
    """Pairs of a donor series with each empty series of the same SKU.

    Only donors meet empty sites in the join, and donors are the fullest
    sites of their SKU, so the output holds one row per candidate transfer.
    """
    donors = plan.filter((F.col("redistribution_signal") == Labels.DONOR) & F.col("sku").isNotNull()).select(
        "sku", F.col("site").alias("donor_site"), F.col("current_stock").alias("donor_stock")
    )
    short = plan.filter(is_zero("current_stock") & F.col("sku").isNotNull()).select(
        "sku", F.col("site").alias("short_site"), F.col("segment").alias("short_segment")
    )
    return donors.join(short, "sku").select("sku", "donor_site", "donor_stock", "short_site", "short_segment")


def inventory_kpis(plan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per site: series, stock held, mean cover, critical empty series and empty share."""
    empty = is_zero("current_stock")
    out = plan.groupBy("site").agg(
        F.count("*").alias("series_count"),
        F.sum("current_stock").alias("total_stock"),
        rounded_mean(F.col("cover_days")).alias("mean_cover_days"),
        F.count_if(empty & (F.col("segment") == F.lit(policy.critical_segment))).alias("critical_stockouts"),
        F.count_if(empty).alias("_empty"),
    )
    return out.select(
        "site", "series_count", "total_stock", "mean_cover_days", "critical_stockouts",
        pct(F.col("_empty"), F.col("series_count")).alias("stockout_pct"),
    )


def replenishment_summary(plan: DataFrame) -> DataFrame:
    """Series count and total current stock per segment, action and signal."""
    return plan.groupBy("segment", "replenishment_action", "redistribution_signal").agg(
        F.count("*").alias("series_count"),
        F.sum("current_stock").alias("total_current_stock"),
    )


def approx_cover_quantiles(plan: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per segment: series with cover, and the estimated median and 90th
    percentile of cover. Each quantile is one of the observed covers, with a
    rank error of at most ``1 / accuracy`` of the segment's series."""
    q = F.percentile_approx("cover_days", [0.5, 0.9], accuracy)
    return (
        plan.filter(F.col("cover_days").isNotNull())
        .groupBy("segment")
        .agg(F.count("*").alias("series_count"), q.alias("_q"))
        .select("segment", "series_count", F.col("_q")[0].alias("p50_cover"), F.col("_q")[1].alias("p90_cover"))
    )
