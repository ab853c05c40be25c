"""Schema checks on read, source column names, and the CSV round trip."""

import math
import os
import tempfile
from datetime import date

import pytest

from shelfwatch.plans import reports
from shelfwatch.sources.tables import SchemaError, read_segments, read_stock


def test_stock_source_names_and_nan(spark):
    df = spark.createDataFrame(
        [("a", "x", float("nan"), date(2026, 1, 1)), ("a", "x", float("inf"), date(2026, 1, 2)),
         ("a", "x", 3.0, date(2026, 1, 3))],
        "codigo string, projeto string, saldo_em_estoque double, date date",
    )
    out = read_stock(spark, df)
    assert out.columns == ["sku", "site", "on_hand", "stock_date"]
    assert [r.on_hand for r in out.orderBy("stock_date").collect()] == [None, None, 3.0]
    raw = read_stock(spark, df, clean=False).orderBy("stock_date").first()
    assert math.isnan(raw.on_hand)


def test_missing_and_mistyped_columns_fail_by_name(spark):
    missing = spark.createDataFrame([("a", 1.0, date(2026, 1, 1))], "sku string, on_hand double, stock_date date")
    with pytest.raises(SchemaError, match="'site'"):
        read_stock(spark, missing)
    mistyped = spark.createDataFrame([("a", "b", "lots", date(2026, 1, 1))],
                                     "sku string, site string, on_hand string, stock_date date")
    with pytest.raises(SchemaError, match="'on_hand'"):
        read_stock(spark, mistyped)
    seg = spark.createDataFrame([("a", "b", "A")], "codigo string, projeto string, segmentacao string")
    with pytest.raises(SchemaError, match="'ingested_on'"):
        read_segments(spark, seg)


def test_segment_timestamps_are_kept(spark):
    from datetime import datetime

    seg = spark.createDataFrame([("a", "b", "A", datetime(2026, 1, 1, 10, 30))],
                                "codigo string, projeto string, segmentacao string, ingestion_date timestamp")
    out = read_segments(spark, seg)
    assert dict(out.dtypes)["ingested_on"] == "timestamp"


def test_csv_round_trip_keeps_values(spark):
    # Made-up report rows with awkward text: commas, quotes, surrounding spaces, empty and NULL.
    df = spark.createDataFrame(
        [("a,b", 1, 24.8, date(2026, 2, 23)), ('say "hi"', 2, 0.0, None), ("", 3, None, date(2026, 1, 1)),
         (None, 4, 12345678.5, date(2026, 1, 2)), (" C ", 5, 1.5, date(2026, 1, 3))],
        "segment string, row_count bigint, stockout_pct double, stock_date date",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    back = reports.export_csv(df, path)
    assert sorted(back.collect(), key=lambda r: r.row_count) == sorted(df.collect(), key=lambda r: r.row_count)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "24.8" in text and "12345678.5" in text and "E" not in text.replace("segment", "")
