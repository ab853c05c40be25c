"""Comma-separated files carry every value unchanged, and wrong ones stop the load."""

from datetime import date

import pytest

from shelfwatch.plans import jobs, reports
from shelfwatch.session import fresh_path
from shelfwatch.sources.tables import SchemaError, read_segments, read_stock

ROWS = [
    ("line\nbreak", 0.30000000000000004, date(2026, 1, 2)), ("carriage\r\nreturn", 1e-12, None), ('a "quoted", text', 24.8, date(2026, 1, 2)),
    ("", 123456789.125, date(2026, 1, 2)), (None, 1e300, date(2026, 1, 2)), (" spaces ", None, date(2026, 1, 2)), ("\\", -0.5, date(2026, 1, 2)),
]


def test_export_reads_back_the_same_rows(spark):
    path = fresh_path(spark, "csv")
    back = reports.export_csv(spark.createDataFrame(ROWS, "label string, value double, day date"), path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    assert ",24.8," in text and ",0.000000000001," in text and ",123456789.125," in text


def test_stock_and_segments_load_from_csv(spark):
    stock, segments, out = (fresh_path(spark, n) for n in ("stock", "segments", "tables"))
    rows = [(d or date(2026, 1, 1), "S\n1", v, k) for k, v, d in ROWS]
    reports.export_csv(spark.createDataFrame(rows, "date date, projeto string, saldo_em_estoque double, codigo string"), stock)
    reports.export_csv(spark.createDataFrame([("K", "S", None, date(2026, 1, 1))], "codigo string, projeto string, segmentacao string, ingestion_date date"),
                       segments)
    for _ in range(2):
        loaded = jobs.load_csv_tables(spark, stock, segments, output=out)
        assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(((k, s, v, d) for d, s, v, k in rows), key=repr)


@pytest.mark.parametrize("column, value", [("on_hand", "12 un"), ("stock_date", "2026-02-30"), ("stock_date", "2026")])
def test_wrong_values_stop_the_load(spark, column, value):
    row = {"sku": "K", "site": "S", "on_hand": "1", "stock_date": "2026-01-01"} | {column: value}
    path = fresh_path(spark, "wrong")
    reports.export_csv(spark.createDataFrame([tuple(row.values())], list(row)), path)
    with pytest.raises(Exception, match=column):
        read_stock(spark, path, fmt="csv").collect()
    with pytest.raises(SchemaError, match="segment"):
        read_segments(spark, path, fmt="csv")
