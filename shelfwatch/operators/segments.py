"""Criticality segments: the current version per item and site, and how far
classification covers the stocked items.

A segment belongs to an item *at a site* and is versioned by ``ingested_on``:
the newest version is the current one and applies to the item's whole stock
history. Keys match by exact equality, so a NULL sku or site never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, UNSEGMENTED, pct, recency_rank
from shelfwatch.functions.policy import Labels
from shelfwatch.operators.key_marks import split_by_marks

# Segment labels that a clean classification may hold; NULL means declassified.
VALID_SEGMENTS = ["A", "B", "C", "D"]


def _version_order(segments: DataFrame) -> F.Column:
    """Sort key whose minimum is the current version: newest day first, then the
    smallest segment value, NULL last."""
    dtype = segments.schema["ingested_on"].dataType.simpleString()
    return F.struct(
        (-recency_rank("ingested_on", dtype)).alias("age"),
        F.col("segment").isNull().alias("seg_null"),
        F.col("segment").alias("segment"),
    )


def latest_segment(segments: DataFrame) -> DataFrame:
    """One row per distinct (sku, site) of the history with its current segment.

    Computed as a ``min`` of a sort key rather than a ranked window, so repeated
    versions are combined map-side before the shuffle and no key's versions are
    ever buffered together.
    """
    return (
        segments.groupBy(*SERIES_KEY)
        .agg(F.min(_version_order(segments)).alias("v"))
        .select(*SERIES_KEY, F.col("v.segment").alias("segment"))
    )


def attach_segment(series: DataFrame, segments: DataFrame) -> DataFrame:
    """Left-join the current segment onto rows keyed by (sku, site).

    Unmatched keys, NULL keys and keys whose newest version is NULL get the
    unclassified label. The planner broadcasts the segment side only when its
    measured size is under the broadcast threshold and otherwise sort-merges.
    """
    return join_segment(series, latest_segment(segments))


def join_segment(series: DataFrame, latest: DataFrame) -> DataFrame:
    """:func:`attach_segment` from a table that :func:`latest_segment` made."""
    return (
        series.join(latest.withColumnRenamed("segment", "_segment"), SERIES_KEY, "left")
        .withColumn("segment", F.coalesce(F.col("_segment"), F.lit(UNSEGMENTED)))
        .drop("_segment")
    )


def split_classified(stock: DataFrame, segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock rows that may have a classification, and rows whose item surely was never classified at their site."""
    key = F.xxhash64(*SERIES_KEY)
    return split_by_marks(stock, key, segments.where(F.col("segment").isNotNull()).select(key))


def unified_stock(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Every stock row with its current segment: ``sku, site, segment, on_hand, stock_date``.

    The row count equals the stock table's; segment keys with no stock add no row.
    Most stock is not classified. Those rows get their label where they are read, and
    only the others are joined, so that few rows are shuffled once the segments are too many to broadcast.
    """
    perhaps, never = split_classified(stock.select(*SERIES_KEY, "on_hand", "stock_date"), segments)
    rows = attach_segment(perhaps, segments).unionByName(never.withColumn("segment", F.lit(UNSEGMENTED)))
    return rows.select(*SERIES_KEY, "segment", "on_hand", "stock_date")


def segment_versions(segments: DataFrame) -> DataFrame:
    """One kept version per (sku, site, ingested_on): repeats collapse and a day
    with several versions keeps the smallest segment value, NULL last."""
    return (
        segments.groupBy(*SERIES_KEY, "ingested_on")
        .agg(F.min(F.struct(F.col("segment").isNull().alias("n"), F.col("segment").alias("s"))).alias("v"))
        .select(*SERIES_KEY, F.col("v.s").alias("segment"), "ingested_on")
    )


def segment_versions_scd(segments: DataFrame) -> DataFrame:
    """The history as validity intervals: ``sku, site, segment, valid_from, valid_to, is_current``.

    ``valid_to`` is the next kept version's day (exclusive), NULL for the newest.
    The window holds one key's kept versions, at most one per day.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("ingested_on")
    nxt = F.lead("ingested_on").over(w)
    return segment_versions(segments).select(
        *SERIES_KEY,
        "segment",
        F.col("ingested_on").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def segment_changes(segments: DataFrame) -> DataFrame:
    """Every change of an item's segment at a site: ``sku, site, changed_on,
    previous_segment, segment``.

    Versions are the kept ones of :func:`segment_versions` (one per day); a
    change is a version whose segment differs from the one before it, NULL
    (declassified) counting as a value, so re-sending the same segment is no
    change. The window holds one key's kept versions, at most one per day.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("ingested_on")
    v = segment_versions(segments).select(
        "*", F.lag("segment").over(w).alias("previous_segment"), F.row_number().over(w).alias("_k")
    )
    return v.filter((F.col("_k") > 1) & ~F.col("segment").eqNullSafe(F.col("previous_segment"))).select(
        *SERIES_KEY, F.col("ingested_on").alias("changed_on"), "previous_segment", "segment"
    )


def unified_stock_as_of(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Every stock row with the segment in force on its own date.

    An interval join: the equi-join on (sku, site) meets a key's few validity
    intervals, and the range test keeps the one that holds the stock date.
    """
    scd = segment_versions_scd(segments).select(
        *SERIES_KEY, F.col("segment").alias("_segment"), "valid_from", "valid_to"
    )
    s = stock.select(*SERIES_KEY, "on_hand", "stock_date").alias("s")
    v = scd.alias("v")
    cond = (
        (F.col("s.sku") == F.col("v.sku"))
        & (F.col("s.site") == F.col("v.site"))
        & (F.col("v.valid_from") <= F.col("s.stock_date"))
        & (F.col("v.valid_to").isNull() | (F.col("s.stock_date") < F.col("v.valid_to")))
    )
    return s.join(v, cond, "left").select(
        F.col("s.sku").alias("sku"),
        F.col("s.site").alias("site"),
        F.coalesce(F.col("v._segment"), F.lit(UNSEGMENTED)).alias("segment"),
        F.col("s.on_hand").alias("on_hand"),
        F.col("s.stock_date").alias("stock_date"),
    )


def _stocked_pairs(stock: DataFrame) -> DataFrame:
    return stock.select(*SERIES_KEY).distinct()


def _pair_classification(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Per stocked (sku, site): whether any version is non-NULL and whether the
    pair has no version or a NULL one, over all versions."""
    flags = segments.groupBy(*SERIES_KEY).agg(
        F.max(F.col("segment").isNotNull()).alias("has_segment"),
        F.max(F.col("segment").isNull()).alias("has_null"),
    )
    return (
        _stocked_pairs(stock)
        .join(flags, SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            F.coalesce("has_segment", F.lit(False)).alias("classified"),
            (F.col("has_null").isNull() | F.col("has_null")).alias("unclassified"),
        )
    )


def _status_rows(counts: DataFrame) -> DataFrame:
    """Unpivot (classified, unclassified) counts to one row per status that occurs."""
    return (
        counts.select(
            F.explode(
                F.array(
                    F.struct(F.lit(Labels.UNCLASSIFIED).alias("segment_status"), F.col("unclassified").alias("sku_count")),
                    F.struct(F.lit(Labels.CLASSIFIED).alias("segment_status"), F.col("classified").alias("sku_count")),
                )
            ).alias("r")
        )
        .select("r.segment_status", F.col("r.sku_count").cast("long").alias("sku_count"))
        .filter(F.col("sku_count") > 0)
    )


def segment_coverage(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct stocked SKUs with and without a segment: ``segment_status, sku_count``.

    Every version counts, not only the newest, so one SKU can be in both rows.
    The SKU-level flags are reduced once, then summed in a single global row.
    """
    per_sku = (
        _pair_classification(stock, segments)
        .filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.max("classified").alias("c"), F.max("unclassified").alias("u"))
    )
    counts = per_sku.agg(
        F.count_if(F.col("c")).alias("classified"),
        F.count_if(F.col("u")).alias("unclassified"),
    )
    return _status_rows(counts)


def approx_segment_coverage(stock: DataFrame, segments: DataFrame, lg_k: int = 14) -> DataFrame:
    """``segment_coverage`` with sketch-estimated counts, for very large tables.

    Each status keeps an HLL sketch of SKU values, so the SKU-level shuffle of
    the exact count is replaced by merging fixed-size sketches. Small counts
    are kept exactly by the sketch's list mode.
    """
    pairs = _pair_classification(stock, segments).filter(F.col("sku").isNotNull())
    counts = pairs.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("classified"), F.col("sku")), lg_k)).alias("classified"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("unclassified"), F.col("sku")), lg_k)).alias("unclassified"),
    )
    return _status_rows(counts)


def unsegmented_share(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """``segment_coverage`` plus each row's share of the summed counts, in percent."""
    cov = segment_coverage(stock, segments)
    total = F.sum("sku_count").over(Window.partitionBy())
    return cov.select("segment_status", "sku_count", pct(F.col("sku_count"), total).alias("share_pct"))


def sku_match_counts(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct stocked SKUs, and those whose exact (sku, site) has any version."""
    keys = segments.select(*SERIES_KEY).distinct().withColumn("_m", F.lit(True))
    per_sku = (
        _stocked_pairs(stock)
        .filter(F.col("sku").isNotNull())
        .join(keys, SERIES_KEY, "left")
        .groupBy("sku")
        .agg(F.max(F.coalesce("_m", F.lit(False))).alias("m"))
    )
    return per_sku.agg(
        F.count("*").alias("stock_skus"),
        F.count_if(F.col("m")).alias("matched_skus"),
    )


def segment_tie_conflicts(segments: DataFrame) -> DataFrame:
    """Keys whose newest day holds two or more different segments (NULL a value).

    ``segments`` lists the day's distinct non-NULL values in binary order and
    ``has_null`` tells whether a NULL version is among them.
    """
    per_day = segments.groupBy(*SERIES_KEY, "ingested_on").agg(
        F.array_sort(F.collect_set("segment")).alias("segments"),
        F.max(F.col("segment").isNull()).alias("has_null"),
    )
    latest = per_day.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("ingested_on", "segments", "has_null")).alias("d")
    )
    return (
        latest.select(*SERIES_KEY, "d.ingested_on", "d.segments", "d.has_null")
        .filter(F.size("segments") + F.col("has_null").cast("int") >= 2)
    )


def is_valid_segment(c: str = "segment") -> F.Column:
    """A clean label is exactly A, B, C or D, or NULL (declassified)."""
    return F.col(c).isNull() | F.col(c).isin(*VALID_SEGMENTS)


def clean_segment_history(segments: DataFrame) -> DataFrame:
    """Distinct history rows with a valid label; values kept as stored."""
    return segments.filter(is_valid_segment()).distinct()


def quarantined_segments(segments: DataFrame) -> DataFrame:
    """History rows whose label is not A, B, C, D or NULL, with the reason."""
    return segments.filter(~is_valid_segment()).withColumn("reason", F.lit("invalid_segment"))


def segment_mix_by_site(stock: DataFrame, segments: DataFrame) -> DataFrame:
    """How each site's stocked series split across current segments, in percent."""
    series = attach_segment(_stocked_pairs(stock), segments)
    counts = series.groupBy("site", "segment").agg(F.count("*").alias("series_count"))
    site_total = F.sum("series_count").over(Window.partitionBy("site"))
    return counts.select("site", "segment", "series_count", pct(F.col("series_count"), site_total).alias("share_pct"))
