"""Segment suggestion learns behaviour that separates segments."""

import os
import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfwatch.operators import suggestions
from shelfwatch.plans import jobs


def test_held_out_accuracy(spark):
    # Made-up stock: critical items (A) run out often, D items almost never.
    rnd = random.Random(5)
    stock, segs = [], []
    for i in range(240):
        seg = ["A", "D"][i % 2]
        p_zero = 0.6 if seg == "A" else 0.02
        level = 30.0
        for d in range(40):
            level = 0.0 if rnd.random() < p_zero else level - rnd.choice([0, 1, 2]) if level > 5 else 30.0
            stock.append((f"I{i}", "S", float(level), date(2026, 1, 1) + timedelta(days=d)))
        segs.append((f"I{i}", "S", seg, date(2025, 12, 1)))
    stock_df = spark.createDataFrame(stock, "sku string, site string, on_hand double, stock_date date")
    seg_df = spark.createDataFrame(segs, "sku string, site string, segment string, ingested_on date")
    feats = suggestions.series_features(stock_df, seg_df)
    is_test = F.substring("sku", 2, 5).cast("int") % 4 == 0
    model = suggestions.fit_segment_model(feats.filter(~is_test), num_trees=20)
    scored = suggestions.predict_segments(model, feats.filter(is_test))
    acc = scored.agg(F.avg((F.col("suggested_segment") == F.col("segment")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_every_unclassified_series_gets_a_suggestion(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = jobs.segment_suggestion(spark, folder).collect()
    backlog = jobs.unclassified_series_backlog(spark, folder).dropna(subset=["sku", "site"])
    assert {(r.sku, r.site) for r in got} == {(r.sku, r.site) for r in backlog.collect()}
    assert {r.suggested_segment for r in got} <= {"A", "B", "C", "D"} and all(0 < r.confidence <= 1 for r in got)
