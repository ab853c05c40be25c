"""Segments from shortages: right for held-out series, and defined without any classification."""

import os

from pyspark.sql import functions as F

from shelfwatch.operators.criticality import segment_from_requests
from shelfwatch.operators.segments import VALID_SEGMENTS, latest_segment
from shelfwatch.plans import jobs


def test_finds_hidden_segments(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")  # smaller tables have too few classified series to tell
    segments, moves = jobs.segment_table(spark, folder), jobs.movements(spark, folder)
    hidden = F.crc32(F.concat("sku", "site").cast("binary")) % 2 == 0
    found = segment_from_requests(moves, segments.where(~hidden)).where((F.col("short_requests") >= 20) & hidden).drop("segment")
    truth = latest_segment(segments).where(F.col("segment").isin(*VALID_SEGMENTS))
    right = [r.segment == r.suggested_segment for r in found.join(truth, ["sku", "site"]).collect()]
    assert len(right) >= 200 and sum(right) / len(right) >= 0.8


def test_no_classification_gives_no_suggestion(spark):
    moves = spark.createDataFrame(
        [("K", "S", "saida", 0.0, 1.0, True), ("K", "S", "saida", 1.0, 2.0, False), ("K", "S", "saida", 2.0, 2.0, True), ("K", "S", "saida", 0.0, 1.0, None),
         ("K", "S", "saida", 0.0, float("nan"), True), ("K", "S", "entrada", 0.0, 1.0, True), (None, "S", "saida", 0.0, 1.0, True)],
        "sku string, site string, kind string, quantity double, requested double, bike_stopped boolean")
    segments = spark.createDataFrame([], "sku string, site string, segment string, ingested_on date, comment string")
    assert [tuple(r) for r in segment_from_requests(moves, segments).collect()] == [("K", "S", "sem segmentacao", 2, 1, None, None)]
    assert segment_from_requests(moves.limit(0), segments).count() == 0
