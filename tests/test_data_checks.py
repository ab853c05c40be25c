"""Data checks and the versioned segments on a few made-up rows, worked out by hand."""

from datetime import date, datetime

import pytest

from shelfwatch.operators import quality, segments, stockouts

NAN, INF = float("nan"), float("inf")
D1, D2, D3 = date(2026, 2, 1), date(2026, 2, 2), date(2026, 2, 3)


def at(day, hour=3):
    return datetime(2026, 2, day, hour)


STOCK = [
    ("K1", "N", 5.0, D1, at(2)), ("K1", "N", 5.0, D1, at(2)), ("K1", "N", 7.0, D1, at(5)),  # a repeat, then a restatement
    ("K1", "N", 0.0, D2, at(3)), ("K2", "N", NAN, D1, at(2)), ("K2", "N", None, D1, at(2)), ("K2", "N", -1.0, D2, at(9)),
    ("K3", "S", INF, D1, at(2)), ("K3", "S", 4.0, D1, at(2)), (None, "S", 0.0, D3, at(4)),
]
VERSIONS = [
    ("K1", "N", "B", D1), ("K1", "N", "B", D1), ("K1", "N", "A", D1), ("K1", "N", "A", D3),
    ("K2", "N", "C", D1), ("K2", "N", None, D2),
    ("K3", "S", "D", D2), ("K3", "S", None, D2), ("K3", "S", "E", D1), ("k3", "S", "A", D1),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(STOCK, "sku string, site string, on_hand double, stock_date date, loaded_at timestamp"),
            spark.createDataFrame([(*v, None) for v in VERSIONS], "sku string, site string, segment string, ingested_on date, comment string"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_input_quality(tables):
    assert dict(map(tuple, quality.input_quality(*tables).collect())) == {
        "stock_null_key": 1, "stock_null_date": 0, "stock_null_balance": 2, "stock_negative_balance": 1, "stock_duplicate_day": 4,
        "segment_tied_versions": 1, "segment_invalid_label": 1, "segment_without_stock": 1}


def test_duplicate_days_and_the_row_that_is_kept(tables):
    stock, _ = tables
    assert rows(quality.duplicate_snapshot_keys(stock)) == [
        ("K1", "N", D1, 3, 2, 5.0, 7.0, at(2), at(5)), ("K2", "N", D1, 2, 0, None, None, at(2), at(2)),
        ("K3", "S", D1, 2, 2, 4.0, INF, at(2), at(2))]
    assert rows(quality.dedupe_stock_snapshots(stock)) == sorted([
        ("K1", "N", 7.0, D1, at(5)), ("K1", "N", 0.0, D2, at(3)), ("K2", "N", None, D1, at(2)), ("K2", "N", -1.0, D2, at(9)),
        ("K3", "S", INF, D1, at(2)), (None, "S", 0.0, D3, at(4))], key=str)


def test_site_freshness(tables):
    assert rows(quality.site_freshness(tables[0])) == [("N", 7, D2, at(9), 2, 7), ("S", 3, D3, at(4), 0, 1)]


def test_segment_versions(tables):
    _, history = tables
    assert rows(segments.segment_versions_scd(history)) == sorted([
        ("K1", "N", "A", D1, D3, False), ("K1", "N", "A", D3, None, True), ("K2", "N", "C", D1, D2, False), ("K2", "N", None, D2, None, True),
        ("K3", "S", "E", D1, D2, False), ("K3", "S", "D", D2, None, True), ("k3", "S", "A", D1, None, True)], key=str)
    assert [(r.sku, r.site, r.ingested_on, r.segments, r.has_null) for r in segments.segment_tie_conflicts(history).collect()] == [("K3", "S", D2, ["D"], True)]


def test_unclassified_backlog(tables):
    stock, history = tables
    assert rows(stockouts.unclassified_series_backlog(stock, history)) == [
        ("K2", "N", "declassified", 3, 0, -1.0), (None, "S", "no_version", 1, 1, 0.0)]
