"""Classifications whose item code or site was typed differently from the stock table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY


def _plain() -> list[Column]:
    """The key without outer white space and case."""
    return [F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")).alias(f"_{c}") for c in SERIES_KEY]


def lost_keys(segments: DataFrame, stock: DataFrame) -> DataFrame:
    """Each (sku, site) of the segment history that the stock table lacks, with the stock key it
    was meant for: ``sku, site, status, stock_sku, stock_site, version_count``.

    ``status`` is ``repaired`` if one stock key differs only in case and outer white space,
    ``ambiguous`` if several do, and ``not_stocked`` if none does.
    """
    stocked = stock.select(*SERIES_KEY).dropna().distinct()
    typed = segments.groupBy(*SERIES_KEY).agg(F.count("*").alias("version_count"))
    alike = stocked.groupBy(*_plain()).agg(F.count("*").alias("_n"), F.min("sku").alias("_stock_sku"), F.min("site").alias("_stock_site"))
    found = typed.join(stocked, SERIES_KEY, "left_anti").select("*", *_plain()).join(alike, ["_sku", "_site"], "left")
    one = F.col("_n") == 1
    return found.select(
        *SERIES_KEY,
        F.when(one, "repaired").when(F.col("_n") > 1, "ambiguous").otherwise("not_stocked").alias("status"),
        F.when(one, F.col("_stock_sku")).alias("stock_sku"), F.when(one, F.col("_stock_site")).alias("stock_site"), "version_count")


def repaired_history(segments: DataFrame, lost: DataFrame) -> DataFrame:
    """The segment history with repaired keys; all else, repeats included, is unchanged."""
    repairs = lost.where("status = 'repaired'").select(*SERIES_KEY, "stock_sku", "stock_site")
    key = {c: F.coalesce(f"stock_{c}", c) for c in SERIES_KEY}
    return segments.join(repairs, SERIES_KEY, "left").withColumns(key).select(segments.columns)
