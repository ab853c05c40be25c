"""How critical an item is, by how often its shortages stopped a bike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null
from shelfwatch.operators.demand import REQUEST
from shelfwatch.operators.segments import VALID_SEGMENTS, attach_segment


def segment_from_requests(movements: DataFrame, segments: DataFrame) -> DataFrame:
    """Per item and site with a shortage: the segment that its shortages speak for.

    Output: ``sku, site, segment, short_requests, stopped_bikes, suggested_segment, confidence``. Among the
    classified series, each segment has its own share of short requests that stopped a bike. A series
    gets the segment under which its own count is the most probable, given how common each segment is;
    ``confidence`` is that segment's probability if all series of a segment were alike; as they are not, it is somewhat
    too high for series with many shortages. Series without a classification can so be given one, and a
    confident suggestion that differs from the current ``segment`` is a reason to look at it again.

    Requests whose amounts or effect are unknown are left out, as are those without an item or a site. Without any
    classified series there is no suggestion. Of equally probable segments the first is taken.
    """
    asked, given = finite_or_null("requested"), finite_or_null("quantity")
    short = movements.where((F.col("kind") == REQUEST) & (given < asked) & F.col("bike_stopped").isNotNull()).dropna(subset=SERIES_KEY)
    cases = attach_segment(short.groupBy(*SERIES_KEY).agg(F.count("*").alias("short_requests"), F.count_if("bike_stopped").alias("stopped_bikes")), segments)
    share = (F.sum("stopped_bikes") + 0.5) / (F.sum("short_requests") + 1)
    known = cases.where(F.col("segment").isin(*VALID_SEGMENTS)).groupBy("segment").agg(F.ln(F.count("*")).alias("prior"), share.alias("share"))
    model = known.agg(F.collect_list(F.struct("segment", "prior", F.ln("share").alias("stopped"), F.ln(1 - F.col("share")).alias("not_stopped")))).scalar()
    went_on = F.col("short_requests") - F.col("stopped_bikes")
    against = F.transform("_model", lambda m: F.struct(
        (-m["prior"] - F.col("stopped_bikes") * m["stopped"] - went_on * m["not_stopped"]).alias("loss"), m["segment"].alias("segment")))
    scored = cases.withColumn("_model", model).withColumn("_against", against).withColumn("_best", F.array_min("_against"))
    total = F.aggregate("_against", F.lit(0.0), lambda s, m: s + F.exp(F.col("_best.loss") - m["loss"]))
    return scored.select(*SERIES_KEY, "segment", "short_requests", "stopped_bikes", F.col("_best.segment").alias("suggested_segment"),
                         F.when(F.col("_best").isNotNull(), F.try_divide(F.lit(1.0), total)).alias("confidence"))
