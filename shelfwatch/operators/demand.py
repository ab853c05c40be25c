"""What workshops asked for, how much of it the stock could serve, and what they will ask for next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null, ratio
from shelfwatch.operators.segments import attach_segment

REQUEST = "saida"  # the kind of movement that a workshop's request makes


def demand_fill_rate(movements: DataFrame, segments: DataFrame) -> DataFrame:
    """Per site and current segment: requests, units asked for and served, the share served,
    and requests that fell short and kept a bike out of service.

    Requests without a finite quantity or requested amount are left out. Requests are summed
    per item and site before they meet their segment.
    """
    asked, given = F.col("requested"), F.col("quantity")
    requests = movements.where((F.col("kind") == REQUEST) & finite_or_null(asked).isNotNull() & finite_or_null(given).isNotNull())
    per_series = requests.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("requests"),
        F.sum(asked).alias("requested_units"),
        F.sum(F.least(given, asked)).alias("served_units"),
        F.count_if((given < asked) & F.col("bike_stopped")).alias("stopped_bikes"),
    )
    out = attach_segment(per_series, segments).groupBy("site", "segment").agg(
        *(F.sum(c).alias(c) for c in ("requests", "requested_units", "served_units", "stopped_bikes")))
    return out.select("site", "segment", "requests", "requested_units", "served_units",
                      ratio(F.col("served_units"), F.col("requested_units")).alias("fill_rate"), "stopped_bikes")


MEMORY_DAYS = 120.0  # a request this old weighs 1/e of one of today
QUIET_DAYS = 10
QUIET_GAPS = 3


def demand_forecast(movements: DataFrame, horizon: int = 28) -> DataFrame:
    """Units that each site is expected to ask for: ``sku, site, forecast_from, expected_demand``.

    The forecast covers ``horizon`` days from the day after the table's latest movement. A series' daily
    demand is the mean over its days since its first request, recent days weighing more. Demand is
    intermittent and ends when an item falls out of use: a series that has been quiet for more than
    ``QUIET_GAPS`` of its usual gaps between requests, and ``QUIET_DAYS`` at least, is expected to ask for
    nothing. Requests count in full whether or not they were served; unknown amounts are left out.
    """
    latest = movements.agg(F.max("moved_on")).scalar()
    age = F.datediff(latest, "moved_on")
    requests = movements.where((F.col("kind") == REQUEST) & finite_or_null("requested").isNotNull()).dropna(subset=SERIES_KEY)
    series = requests.groupBy(*SERIES_KEY).agg(
        F.sum(F.col("requested") * F.exp(-age / MEMORY_DAYS)).alias("units"), F.count("*").alias("n"),
        (F.max(age) + 1).alias("days"), F.min(age).alias("quiet"))
    weight = (1 - F.exp(-F.col("days") / MEMORY_DAYS)) / (1 - F.exp(F.lit(-1 / MEMORY_DAYS)))
    active = F.col("quiet") <= F.greatest(F.lit(float(QUIET_DAYS)), QUIET_GAPS * (F.col("days") - F.col("quiet")) / F.col("n"))
    expected = F.when(active, F.greatest(F.col("units"), F.lit(0.0)) / weight * horizon).otherwise(0.0)
    return series.select(*SERIES_KEY, F.date_add(latest, 1).alias("forecast_from"), F.round(expected, 6).alias("expected_demand"))
