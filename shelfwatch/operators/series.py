"""Per-series building blocks over the daily stock table.

A *series* is one (sku, site), NULL counting as a key value, with its rows in
the order ``stock_date``, then ``on_hand`` with NULL first. Repeated rows are
separate, consecutive rows.

Everything here starts from :func:`balance_groups`: stock rows are first
combined into one row per (sku, site, stock_date, on_hand) with a copy count.
That aggregation runs map-side before the shuffle, so a key, site or group of
copies holding a large share of the table never lands whole in one task; only
then are the groups of each series sorted by date. Within a group the copies
are consecutive in series order, so the first copy sees the previous group's
balance and every later copy sees its own balance (a change of 0, a zero that
continues a run). Row-level outputs expand the copies back, in bounded chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import EXACT_LIMIT, SERIES_KEY, exact_mean, is_zero, share
from shelfwatch.operators.segments import attach_segment

# Copies of one row that a task generates at a time.
EXPAND_CHUNK = 1 << 16


def series_window() -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy(F.col("stock_date").asc(), F.col("on_hand").asc_nulls_first())


GROUP_KEY = [*SERIES_KEY, "stock_date", "on_hand"]


def copies_of(stock: DataFrame) -> Column:
    """Rows a stock row stands for: 1, or its ``copies`` when the input is
    already grouped (as the streaming state keeps it)."""
    return F.col("copies") if "copies" in stock.columns else F.lit(1).cast("long")


def group_rows(stock: DataFrame) -> DataFrame:
    """Identical (sku, site, stock_date, on_hand) rows combined into one row
    with their ``copies``; partial aggregation combines them before the shuffle."""
    return stock.groupBy(*GROUP_KEY).agg(F.sum(copies_of(stock)).alias("copies"))


def balance_groups(stock: DataFrame) -> DataFrame:
    """One row per (sku, site, stock_date, on_hand) with ``copies`` and the
    balance of the row just before its first copy (``prev_on_hand``, NULL when
    that row is absent or NULL), plus ``is_last`` for the series' last group."""
    return groups_in_order(group_rows(stock))


def groups_in_order(groups: DataFrame) -> DataFrame:
    """:func:`balance_groups` of rows that are distinct already and have their ``copies``."""
    w = series_window()
    return groups.select(
        "*",
        F.lag("on_hand").over(w).alias("prev_on_hand"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_last"),
    )


def expand_copies(groups: DataFrame, columns: list[str], flag: str, first: Column, rest: Column) -> DataFrame:
    """Turn balance groups back into one row per stock row.

    The first copy of each group carries ``first`` and the other copies carry
    ``rest`` in column ``flag``; ``rest`` may use only the group's own columns.
    The first copy stays in place. All others are generated in chunks of at most
    ``EXPAND_CHUNK`` rows whose small descriptors are spread over tasks by a
    shuffle, so no task expands a hot group alone. Both parts ask for ``copies``:
    only then are their groups the same to Spark, which reads and groups the stock once.
    """
    head = groups.filter(F.col("copies") > 0).select(*columns, first.alias(flag))
    extra = groups.filter(F.col("copies") > 1).select(*columns, rest.alias(flag), (F.col("copies") - 1).alias("_n"))
    n_chunks = F.floor((F.col("_n") - 1) / EXPAND_CHUNK).cast("long")
    size = F.least(F.lit(EXPAND_CHUNK).cast("long"), F.col("_n") - F.col("_chunk") * EXPAND_CHUNK)
    tail = (
        extra.select("*", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)).alias("_chunk"))
        .repartition("_chunk", *columns)
        .select(*columns, flag, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i"))
        .select(*columns, flag)
    )
    return head.unionByName(tail)


_ROW_COLUMNS = ["sku", "site", "on_hand", "stock_date"]


def flag_stockouts(stock: DataFrame) -> DataFrame:
    """Every stock row with ``is_stockout`` = 1 when the balance is exactly zero."""
    return stock.select(*_ROW_COLUMNS, is_zero("on_hand").cast("int").alias("is_stockout"))


def stock_changes(stock: DataFrame) -> DataFrame:
    """Every stock row with ``stock_change`` = balance minus the previous row's.

    NULL on a series' first row or when either balance is NULL; a repeated row
    changes by 0. A change across missing days is not divided by the gap.
    """
    g = balance_groups(stock)
    return expand_copies(
        g, _ROW_COLUMNS, "stock_change",
        first=F.col("on_hand") - F.col("prev_on_hand"),
        rest=F.col("on_hand") - F.col("on_hand"),
    )


def start_flag(strict: bool) -> Column:
    zero = is_zero("on_hand")
    if strict:
        return (zero & F.coalesce(F.col("prev_on_hand") > 0, F.lit(False))).cast("int")
    return (zero & ~is_zero("prev_on_hand")).cast("int")


def episode_starts(stock: DataFrame, strict: bool = False) -> DataFrame:
    """Every stock row with ``is_episode_start``.

    By default a zero starts an episode when the previous row is absent or not
    exactly zero (NULL and negative included). With ``strict`` only a zero
    right after a positive balance starts one. A repeated zero continues the
    run, and calendar gaps never split it.
    """
    g = balance_groups(stock)
    return expand_copies(g, _ROW_COLUMNS, "is_episode_start", first=start_flag(strict), rest=F.lit(0))


def episode_starts_strict(stock: DataFrame) -> DataFrame:
    """:func:`episode_starts` with the strict rule: zero after positive stock."""
    return episode_starts(stock, strict=True)


def _last_value(date_col: str = "stock_date", value_col: str = "on_hand") -> Column:
    """Aggregate giving the last row in series order: latest date, then the
    largest balance, NULL only when all balances of that date are NULL."""
    return F.max(F.struct(
        F.col(date_col).alias("d"),
        F.col(value_col).isNotNull().alias("nn"),
        F.col(value_col).alias("v"),
    ))


def series_summary(stock: DataFrame) -> DataFrame:
    """One row per series with every per-series metric the reports use.

    ``row_count, stockout_days, first_stockout, last_stockout, episode_count,
    drop_count, mean_consumption`` (unrounded, NULL without drops),
    ``drop_total`` (the exact decimal sum of the drops, for exact ratios; NULL when
    a drop exceeds ``EXACT_LIMIT``),
    ``drop_stddev`` (sample deviation of the drop sizes, NULL below two drops),
    ``current_stock`` and ``last_date``. Grouping reuses the window's
    partitioning, so the table is shuffled once after the map-side combine.
    """
    g = balance_groups(stock)
    zero = is_zero("on_hand")
    change = F.col("on_hand") - F.col("prev_on_hand")
    size = F.when(change < 0, -change)
    drop = F.when(size <= EXACT_LIMIT, size).cast("decimal(38,9)")
    exact = F.max(size) <= EXACT_LIMIT
    n = F.col("drop_count")
    # Sample variance from exact decimal moments: the result does not depend on
    # the order rows reach each task, so reruns round the same way.
    spread = (n * F.col("_drop_squares") - F.col("drop_total") * F.col("drop_total")).cast("double")
    stddev = F.when(n >= 2, F.coalesce(F.sqrt(F.greatest(spread, F.lit(0.0)) / (n * (n - 1)).cast("double")), F.col("_rough_stddev")))
    return g.groupBy(*SERIES_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(zero, F.col("copies")).otherwise(0)).alias("stockout_days"),
        F.min(F.when(zero, F.col("stock_date"))).alias("first_stockout"),
        F.max(F.when(zero, F.col("stock_date"))).alias("last_stockout"),
        F.count_if(zero & ~is_zero("prev_on_hand")).alias("episode_count"),
        F.count_if(change < 0).alias("drop_count"),
        exact_mean(size).alias("mean_consumption"),
        F.when(exact, F.sum(drop)).alias("drop_total"),
        F.when(exact, F.sum(drop * drop)).alias("_drop_squares"),
        F.when(~exact, F.stddev_samp(size)).alias("_rough_stddev"),
        _last_value().alias("_last"),
    ).select(
        *SERIES_KEY, "row_count", "stockout_days", "first_stockout", "last_stockout", "episode_count",
        "drop_count", "mean_consumption", "drop_total", stddev.alias("drop_stddev"),
        F.col("_last.v").alias("current_stock"), F.col("_last.d").alias("last_date"),
    )


def segmented_series(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """:func:`series_summary` with each series' current ``segment``.

    Stock-out history, the replenishment plan and the rates per segment are
    all functions of this table, one row per series; a batch that builds
    several of them writes it once instead of rereading the stock table.
    """
    return attach_segment(series_summary(stock), segments)


def stockout_summary(stock: DataFrame) -> DataFrame:
    """Per series: zero rows, their share of rows (4 decimals), first and last
    zero date, and the number of separate runs of zeros."""
    s = series_summary(stock)
    return s.select(
        *SERIES_KEY,
        F.col("stockout_days").cast("long").alias("stockout_days"),
        share(F.col("stockout_days"), F.col("row_count"), 4).alias("stockout_rate"),
        "first_stockout", "last_stockout",
        F.col("episode_count").cast("long").alias("episode_count"),
    )


def _latest_candidates(stock: DataFrame) -> DataFrame:
    """``sku, site, stock_date, on_hand`` of a few rows of each series, its last one among them.

    A day and a balance of up to three decimals fit one whole number that sorts like the two, and Spark keeps the largest such
    number of each series in a hash table, without sorting rows. Rows whose day or balance doesn't fit stay as they are.
    """
    day, thousandths = F.unix_date("stock_date"), F.rint(F.col("on_hand") * 1000)
    fits = F.col("on_hand").isNull() | ((F.abs("on_hand") < 1 << 28) & (thousandths / 1000 == F.col("on_hand")))
    level = F.coalesce(thousandths.cast("long") + (1 << 39), F.lit(0))  # 0 is an unknown balance, which comes first
    packed = F.when(fits & day.between(-(1 << 22), 1 << 22), day.cast("long") * (1 << 40) + level)
    found = stock.select(
        *SERIES_KEY, packed.alias("_packed"), F.when(packed.isNull(), F.col("stock_date")).alias("_day"),
        F.when(packed.isNull(), F.col("on_hand")).alias("_balance"),
    ).groupBy(*SERIES_KEY, "_day", "_balance").agg(F.max("_packed").alias("_packed"))
    level = F.col("_packed").bitwiseAND((1 << 40) - 1)
    return found.select(
        *SERIES_KEY,
        F.coalesce("_day", F.date_from_unix_date(F.shiftright("_packed", 40).cast("int"))).alias("stock_date"),
        F.coalesce("_balance", F.when(level > 0, (level - (1 << 39)) / 1000)).alias("on_hand"),
    )


def current_stock(stock: DataFrame) -> DataFrame:
    """Each series' last balance and that row's date: ``sku, site, current_stock, stock_date``.

    A plain aggregate over a sort key, so it combines map-side.
    """
    return _latest_candidates(stock).groupBy(*SERIES_KEY).agg(_last_value().alias("_last")).select(
        *SERIES_KEY, F.col("_last.v").alias("current_stock"), F.col("_last.d").alias("stock_date")
    )


def status_of(current: Column) -> Column:
    from shelfwatch.functions.policy import Labels

    return F.when(is_zero(current), F.lit(Labels.OUT_OF_STOCK)).otherwise(F.lit(Labels.AVAILABLE))


def current_status(stock: DataFrame) -> DataFrame:
    """Each series labelled out of stock when its last balance is exactly zero."""
    return current_stock(stock).select(*SERIES_KEY, status_of(F.col("current_stock")).alias("current_status"))


def latest_date(stock: DataFrame) -> DataFrame:
    """The one-row table holding the latest stock date of the whole table."""
    return stock.agg(F.max("stock_date").alias("stock_date"))


def last_day_snapshot(stock: DataFrame) -> DataFrame:
    """All stock rows dated on the table's latest day, unchanged.

    The latest day is a scalar subquery, evaluated once before the scan.
    """
    return stock.filter(F.col("stock_date") == latest_date(stock).scalar())


def mean_consumption(stock: DataFrame) -> DataFrame:
    """Per series with at least one drop: the unrounded mean size of the drops."""
    s = series_summary(stock)
    return s.filter(F.col("drop_count") > 0).select(*SERIES_KEY, "mean_consumption")


def stale_series(stock: DataFrame) -> DataFrame:
    """Series whose own last date is before the table's latest day."""
    s = current_stock(stock)
    d = latest_date(stock).scalar()
    return (
        s.withColumn("_d", d)
        .filter(F.col("stock_date") < F.col("_d"))
        .select(
            *SERIES_KEY,
            F.col("stock_date").alias("last_stock_date"),
            F.datediff("_d", "stock_date").alias("days_silent"),
            F.col("current_stock").alias("last_on_hand"),
            status_of(F.col("current_stock")).alias("current_status"),
        )
    )
