"""Stock-out diagnosis: how often items run out, where, and which are out now.

A stock-out row is a balance of exactly zero; NULL, NaN and negative balances
are not stock-outs. Rates per segment use the *current* segment of each series
for its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, is_zero, lookup, pct, rounded_mean, share
from shelfwatch.functions.policy import DEFAULT_STOCKOUT_WEIGHT, STOCKOUT_WEIGHTS, Labels
from shelfwatch.operators.ranking import global_rank
from shelfwatch.operators.segments import attach_segment, latest_segment
from shelfwatch.operators.series import (
    _last_value,
    balance_groups,
    copies_of,
    latest_date,
    segmented_series,
    series_window,
    status_of,
)


def _counts(stock: DataFrame, *extra: str | F.Column) -> DataFrame:
    """Rows and zero rows per series (and extra grouping columns), combined map-side."""
    n = copies_of(stock)
    return stock.groupBy(*SERIES_KEY, *extra).agg(
        F.sum(n).alias("row_count"),
        F.sum(F.when(is_zero("on_hand"), n).otherwise(0)).alias("stockout_rows"),
    )


def _rate(df: DataFrame, *keys: str) -> DataFrame:
    out = df.groupBy(*keys).agg(
        F.sum("row_count").cast("long").alias("row_count"),
        F.sum("stockout_rows").cast("long").alias("stockout_rows"),
    )
    return out.withColumn("stockout_pct", pct(F.col("stockout_rows"), F.col("row_count")))


def stockout_by_segment(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Share of all historical stock rows at zero, per current segment.

    Rows are counted per series before the segment join, so the join meets one
    row per series instead of one per day.
    """
    return _by_segment(attach_segment(_counts(stock), segments))


def _by_segment(counted: DataFrame) -> DataFrame:
    return _rate(counted, "segment").orderBy(F.desc("stockout_pct"), F.asc("segment"))


def stockout_by_segment_of(series: DataFrame) -> DataFrame:
    """:func:`stockout_by_segment` from a :func:`segmented_series` table."""
    return _by_segment(series.select("segment", "row_count", F.col("stockout_days").alias("stockout_rows")))


def stockout_by_segment_last_day(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """:func:`stockout_by_segment` over the rows of the table's latest day only."""
    last = stock.filter(F.col("stock_date") == latest_date(stock).scalar())
    return stockout_by_segment(last, segments)


def stockout_by_site_segment(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Stock-out rate per site and current segment over all history."""
    return _rate(attach_segment(_counts(stock), segments), "site", "segment")


def daily_stockout_trend(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Stock-out rate per day and current segment.

    A series has about one row a day, so rows meet their segment one by one:
    counting them per series and day first would only add a shuffle.
    """
    n = copies_of(stock)
    rows = stock.select(*SERIES_KEY, "stock_date", n.alias("row_count"), F.when(is_zero("on_hand"), n).otherwise(0).alias("stockout_rows"))
    return _rate(attach_segment(rows, segments), "stock_date", "segment")


def monthly_stockout_by_segment(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Stock-out rate per calendar month (its first day) and current segment."""
    month = F.trunc("stock_date", "month").alias("month")
    return _rate(attach_segment(_counts(stock, month), segments), "month", "segment")


def stockout_cost_by_site(stock: DataFrame, segments: DataFrame, weights: dict | None = None,
                          default_weight: int = DEFAULT_STOCKOUT_WEIGHT, critical_segment: str = "A") -> DataFrame:
    """Per site and calendar month: stock-out rows weighted by the current
    segment's criticality, each site's share of the month's weighted total and
    its rank in that month (1 hurts most; ties share a rank).

    Output: ``site, month, stockout_rows, critical_stockout_rows,
    weighted_stockout_days, cost_share_pct, cost_rank``. Every (site, month)
    with stock rows appears, with zeros when nothing ran out; a month with no
    stock-out at all has NULL shares.

    Rows are counted per series and month map-side before the segment join, so
    the join and the site totals meet one row per series-month; the ranking
    window then runs over at most one row per site and month.
    """
    table = STOCKOUT_WEIGHTS if weights is None else weights
    w = lookup(F.col("segment"), {k: int(v) for k, v in table.items()}, int(default_weight))
    month = F.trunc("stock_date", "month").alias("month")
    per_site = attach_segment(_counts(stock, month), segments).groupBy("site", "month").agg(
        F.sum("stockout_rows").cast("long").alias("stockout_rows"),
        F.sum(F.when(F.col("segment") == F.lit(critical_segment), F.col("stockout_rows")).otherwise(0))
        .cast("long").alias("critical_stockout_rows"),
        F.sum(F.col("stockout_rows") * w).cast("long").alias("weighted_stockout_days"),
    )
    in_month = Window.partitionBy("month")
    return per_site.select(
        "site", "month", "stockout_rows", "critical_stockout_rows", "weighted_stockout_days",
        pct(F.col("weighted_stockout_days"), F.sum("weighted_stockout_days").over(in_month)).alias("cost_share_pct"),
        F.rank().over(in_month.orderBy(F.desc("weighted_stockout_days"))).alias("cost_rank"),
    )


def critical_stockouts(stock: DataFrame, segments: DataFrame, segment: str = "A") -> DataFrame:
    """Rows of one current segment at zero on the table's latest day.

    The latest day is taken over the whole table before any filter, so a
    series that stopped reporting earlier is absent even if it ended at zero.
    Repeated rows stay repeated.
    """
    day = latest_date(stock).scalar()
    rows = stock.filter((F.col("stock_date") == day) & is_zero("on_hand")).select(*SERIES_KEY, "stock_date", "on_hand")
    return (
        attach_segment(rows, segments)
        .filter(F.col("segment") == F.lit(segment))
        .select("stock_date", "site", "sku", "segment", (F.col("on_hand") + F.lit(0.0)).alias("on_hand"))
        .orderBy("site", "sku")
    )


def stockout_history(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Per series: zero rows, zero share, first and last zero date, episodes and
    whether it is out of stock now, with its current segment.

    A series with a NULL sku or site is always reported available, since it
    can never be matched to a last-row lookup by key.
    """
    return stockout_history_of(segmented_series(stock, segments))


def stockout_history_of(series: DataFrame) -> DataFrame:
    """:func:`stockout_history` from a :func:`segmented_series` table.

    A sort first samples its input, which would read and order all balances a
    second time. The finished rows, one per series, are shuffled before it, so
    it samples those.
    """
    return _history_rows(series).hint("rebalance").orderBy(
        F.desc("stockout_rate"), F.desc("stockout_days"), F.desc("episode_count"),
        F.asc_nulls_last("sku"), F.asc_nulls_last("site"),
    )


def _history_rows(series: DataFrame) -> DataFrame:
    null_key = F.col("sku").isNull() | F.col("site").isNull()
    status = F.when(null_key, F.lit(Labels.AVAILABLE)).otherwise(status_of(F.col("current_stock")))
    return series.select(
        *SERIES_KEY,
        "segment",
        F.col("stockout_days").cast("long").alias("stockout_days"),
        share(F.col("stockout_days"), F.col("row_count"), 4).alias("stockout_rate"),
        "first_stockout",
        "last_stockout",
        F.col("episode_count").cast("long").alias("episode_count"),
        status.alias("current_status"),
    )


def _episode_runs(groups: DataFrame) -> DataFrame:
    zero = is_zero("on_hand")
    start = (zero & ~is_zero("prev_on_hand")).cast("int")
    running = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        groups.withColumn("_ep", F.sum(start).over(running))
        .filter(zero)
        .groupBy(*SERIES_KEY, "_ep")
        .agg(
            F.min("stock_date").alias("start_date"),
            F.max("stock_date").alias("end_date"),
            F.sum("copies").cast("long").alias("episode_rows"),
            F.max("is_last").alias("ongoing"),
        )
        .drop("_ep")
    )


def stockout_episodes(stock: DataFrame) -> DataFrame:
    """One row per run of zero balances: ``start_date, end_date, episode_rows, ongoing``.

    A run ends at any NULL, negative or positive row; missing calendar days do
    not split it. ``ongoing`` marks the run that holds the series' last row.
    """
    return episodes_of(balance_groups(stock))


def episodes_of(groups: DataFrame) -> DataFrame:
    """:func:`stockout_episodes` from balance groups."""
    return _episode_runs(groups).select(*SERIES_KEY, "start_date", "end_date", "episode_rows", "ongoing")


def stockout_recovery_time(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Per site and current segment: how long stock-outs last before stock returns.

    Output: ``site, segment, closed_episodes, mean_days_to_recover,
    max_days_to_recover, open_episodes, mean_open_days``. An episode's days
    are the calendar days from its first to its last zero row, both included;
    a closed episode has ended, an open one still holds its series' last row.
    Means are rounded to 2 decimals and NULL when there is no such episode.

    Episodes come from the series path (one row per run of zeros), get their
    segment by key and are combined map-side per site and segment.
    """
    ep = attach_segment(stockout_episodes(stock), segments)
    days = (F.datediff("end_date", "start_date") + F.lit(1)).cast("long")
    closed = ~F.col("ongoing")
    return ep.groupBy("site", "segment").agg(
        F.count_if(closed).alias("closed_episodes"),
        rounded_mean(F.when(closed, days)).alias("mean_days_to_recover"),
        F.max(F.when(closed, days)).alias("max_days_to_recover"),
        F.count_if(F.col("ongoing")).alias("open_episodes"),
        rounded_mean(F.when(F.col("ongoing"), days)).alias("mean_open_days"),
    )


def longest_stockout_episodes(stock: DataFrame, segments: DataFrame, k: int = 10) -> DataFrame:
    """Per current segment, the ``k`` longest episodes by rows.

    Ties go to the earlier start, then sku and site (NULL last). The rank
    filter is planned as a group limit before and after the shuffle, so each
    task sends at most ``k`` episodes per segment.
    """
    ep = attach_segment(stockout_episodes(stock), segments)
    w = Window.partitionBy("segment").orderBy(
        F.desc("episode_rows"), F.asc("start_date"), F.asc_nulls_last("sku"), F.asc_nulls_last("site")
    )
    return (
        ep.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("segment", "rank", "sku", "site", "start_date", "end_date", "episode_rows")
    )


def critical_open_stockouts(stock: DataFrame, segments: DataFrame, segment: str = "A") -> DataFrame:
    """Critical series whose last balance is zero, with the start and length of
    the open episode. Series that stopped reporting early are included."""
    groups = balance_groups(stock)
    open_ep = _episode_runs(groups).filter("ongoing").select(
        *SERIES_KEY, F.col("start_date").alias("open_since"), F.col("episode_rows").alias("open_rows")
    )
    summary = groups.groupBy(*SERIES_KEY).agg(
        F.sum(F.when(is_zero("on_hand"), F.col("copies")).otherwise(0)).cast("long").alias("stockout_days"),
        F.count_if(is_zero("on_hand") & ~is_zero("prev_on_hand")).alias("episode_count"),
    )
    keyed = open_ep.filter(F.col("sku").isNotNull() & F.col("site").isNotNull())
    crit = latest_segment(segments).filter(F.col("segment") == F.lit(segment)).select(*SERIES_KEY)
    return keyed.join(crit, SERIES_KEY, "left_semi").join(summary, SERIES_KEY).select(
        *SERIES_KEY, "open_since", "open_rows", "stockout_days", "episode_count"
    )


def _sku_stockouts(stock: DataFrame) -> DataFrame:
    return (
        stock.filter(F.col("sku").isNotNull() & is_zero("on_hand"))
        .groupBy("sku")
        .agg(F.count("*").alias("stockout_rows"))
    )


def stockout_pareto_skus(stock: DataFrame) -> DataFrame:
    """SKUs ranked by zero rows with the cumulative share of all zero rows.

    Ranking and running sums are computed over range partitions (see
    :func:`global_rank`), never in one task.
    """
    counts = _sku_stockouts(stock)
    total = counts.agg(F.sum("stockout_rows")).scalar()
    ranked = global_rank(counts, [F.desc("stockout_rows"), F.asc("sku")], "stockout_rows")
    return ranked.select(
        "sku", "stockout_rows", "rank",
        (F.col("running_total") / total).alias("cumulative_share"),
    )


def approx_top_stockout_skus(stock: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` SKUs with the most zero rows, in one pass over the table.

    Per-SKU counts are combined in each task before the shuffle, so the pass
    moves one row per task and SKU, and the top ``k`` is kept per task before
    the final merge. The counts are exact, which the estimate allows.
    """
    return (
        _sku_stockouts(stock)
        .orderBy(F.desc("stockout_rows"), F.asc("sku"))
        .limit(k)
        .select("sku", F.col("stockout_rows").alias("est_stockout_rows"))
    )


def top_stockout_series_per_site(stock: DataFrame, segments: DataFrame, k: int = 20) -> DataFrame:
    """Per site, the ``k`` series with the highest stock-out rate."""
    h = _history_rows(segmented_series(stock, segments))
    w = Window.partitionBy("site").orderBy(
        F.desc("stockout_rate"), F.desc("stockout_days"), F.desc("episode_count"), F.asc_nulls_last("sku")
    )
    return (
        h.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site", "rank", "sku", "segment", "stockout_rate", "stockout_days", "episode_count", "current_status")
    )


def unclassified_series_backlog(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Stocked series without a current segment, with the reason and the size
    of their stock-out record: ``declassified`` (newest version NULL) or
    ``no_version`` (including series with a NULL key)."""
    per_series = stock.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_zero("on_hand")).alias("stockout_rows"),
        _last_value().alias("_last"),
    ).withColumn("current_stock", F.col("_last.v"))
    latest = latest_segment(segments).withColumn("_has_version", F.lit(True))
    joined = per_series.join(latest, SERIES_KEY, "left")
    return joined.filter(F.col("segment").isNull()).select(
        *SERIES_KEY,
        F.when(F.col("_has_version"), F.lit("declassified")).otherwise(F.lit("no_version")).alias("reason"),
        F.col("row_count").cast("long").alias("row_count"),
        F.col("stockout_rows").cast("long").alias("stockout_rows"),
        "current_stock",
    )

