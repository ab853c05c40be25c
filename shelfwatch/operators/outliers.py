"""Balances that cannot be true for their item and site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null

TIMES = 50.0  # the usual level, from which on a balance is implausible
ENOUGH = 5  # balances that settle a usual level
ACCURACY = 1000


def usual_levels(stock: DataFrame) -> DataFrame:
    """Per series, the size of balance it usually holds: ``sku, site, usual_level, level_of``.

    This is the median size of its balances that are not zero; one wrong entry does not move it. A series with fewer
    than ``ENOUGH`` of them takes the median over the item's sites, an item with too few that of the site, and a site
    that of all; ``level_of`` says which. Small levels count as one unit, so that items kept in tenths are not held back
    for growing. Medians are estimates of bounded size, so hot sites and items are summed up in parts.
    """
    size = F.abs(finite_or_null("on_hand"))
    held = stock.select(*SERIES_KEY, F.when(size > 0, size).alias("size"))
    median = F.percentile_approx("size", 0.5, ACCURACY)
    enough = F.count("size") >= ENOUGH
    levels = held.groupBy(*SERIES_KEY).agg(F.when(enough, median).alias("own"))
    for key, name in (("sku", "of_item"), ("site", "of_site")):
        of_key = held.groupBy(F.col(key).alias("_key")).agg(F.when(enough, median).alias(name))
        levels = levels.join(of_key, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    everywhere = held.agg(median).scalar()
    level = F.coalesce("own", "of_item", "of_site", everywhere, F.lit(1.0))
    source = F.when(F.col("own").isNotNull(), "series").when(F.col("of_item").isNotNull(), "item").when(F.col("of_site").isNotNull(), "site").otherwise("all")
    return levels.select(*SERIES_KEY, F.greatest(level, F.lit(1.0)).alias("usual_level"), source.alias("level_of"))


def judged_balances(stock: DataFrame, levels: DataFrame, times: float = TIMES) -> DataFrame:
    """Every stock row with its series' usual level, from :func:`usual_levels`, and whether it is ``implausible``: infinite, or more than
    ``times`` the usual level, above or below zero. NULL and NaN are unknown, not implausible."""
    levels = levels.select(*(F.col(c).alias(f"_{c}") for c in SERIES_KEY), "usual_level", "level_of")
    same = F.col("sku").eqNullSafe(F.col("_sku")) & F.col("site").eqNullSafe(F.col("_site"))
    too_much = ~F.isnan("on_hand") & (F.abs("on_hand") > times * F.col("usual_level"))
    return stock.join(levels, same, "left").select(
        *stock.columns, "usual_level", "level_of", F.coalesce(too_much, F.lit(False)).alias("implausible"))
