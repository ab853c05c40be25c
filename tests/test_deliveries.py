"""Deliveries worked out by hand."""

from datetime import date, datetime

import pytest

from shelfwatch.operators import deliveries
from shelfwatch.plans import jobs, reports
from shelfwatch.session import fresh_path

JAN = datetime(2026, 1, 1)
# Made-up lines: id, item, site, balance, day, hour of arrival; then what is wrong with them.
LINES = [
    (1, " ab1 ", "S ", " 12,5 ", "2026-03-04", 1, None),
    (2, "AB1", "S", "7", "04/03/2026", 2, None),  # received later than line 1
    (3, "AB1", "S", "8.00", "2026-03-04", 2, None),  # at the same time as line 2, with a larger id
    (4, "AB2", "S", "-3", "2026-03-04", 1, None),
    (5, " ", "S", "1", "2026-03-04", 1, "empty_sku"),
    (6, "AB3", None, "1", "2026-03-04", 1, "empty_site"),
    (7, "AB3", "S", "7 un", "2026-03-04", 1, "bad_balance"),
    (8, "AB3", "S", "1.", "2026-03-04", 1, "bad_balance"),
    (9, "AB3", "S", "1", "31/02/2026", 1, "bad_date"),
    (10, "AB3", "S", "1", None, 1, "bad_date"),
]
HELD = [("AB1", "S", 1.0, date(2026, 3, 4), JAN), ("AB1", "S", 2.0, date(2026, 3, 4), JAN), ("AB9", "S", 3.0, date(2026, 3, 4), JAN),
        ("AB9", "S", 3.0, date(2026, 3, 4), JAN), (None, "S", 4.0, date(2026, 3, 4), JAN)]
MERGED = [("AB1", "S", 8.0, date(2026, 3, 4), datetime(2026, 3, 5, 2)), ("AB2", "S", -3.0, date(2026, 3, 4), datetime(2026, 3, 5, 1)), *HELD[2:]]


def landing(spark, lines):
    rows = [(i, "f.csv", i + 1, sku, site, value, day, datetime(2026, 3, 5, hour)) for i, sku, site, value, day, hour, _ in lines]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, codigo string, projeto string, saldo_em_estoque string, "
                                       "date string, received_at timestamp")


@pytest.fixture
def held(spark):
    return spark.createDataFrame(HELD, "sku string, site string, on_hand double, stock_date date, loaded_at timestamp")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rejects_name_their_reason(spark):
    found = {r.line_id: r.reason for r in deliveries.landing_rejects(landing(spark, LINES)).collect()}
    assert found == {line[0]: line[-1] for line in LINES if line[-1]}


def test_the_last_valid_line_of_a_day_replaces_what_was_held(spark, held):
    assert rows(deliveries.ingest_stock_deliveries(held, landing(spark, LINES))) == sorted(MERGED, key=repr)


def test_restatements_show_both_balances(spark, held):
    found = deliveries.restatement_diffs(held, landing(spark, LINES)).select("sku", "new_on_hand", "changed", "line_id")
    assert rows(found) == [("AB1", 8.0, True, 3)]


def test_files_are_summed_up(spark):
    found = deliveries.delivery_file_summary(landing(spark, LINES)).first()
    assert (found.lines, found.valid_lines, found.rejected_lines) == (10, 4, 6)
    assert (found.min_stock_date, found.max_stock_date) == (date(2026, 3, 4), date(2026, 3, 4))


def test_each_delivery_builds_on_the_table_before(spark, held):
    first, second, out = (fresh_path(spark, n) for n in ("first", "second", "merged"))
    for folder, lines in ((first, LINES), (second, [(11, "AB2", "S", "6", "2026-03-05", 5, None)])):
        held.write.parquet(jobs.table_path(folder, jobs.STOCK_TABLE))
        landing(spark, lines).write.parquet(jobs.table_path(folder, jobs.LANDING_TABLE))
    for _ in range(2):
        assert rows(jobs.ingest_stock_deliveries(spark, first, output=out)) == sorted(MERGED, key=repr)
    grown = [*MERGED, ("AB2", "S", 6.0, date(2026, 3, 5), datetime(2026, 3, 5, 5))]
    assert rows(jobs.ingest_stock_deliveries(spark, second, output=out)) == sorted(grown, key=repr)
    newest = reports.latest_version(spark, out, "stock_snapshots")
    assert newest.split("v=")[1].startswith("000000000002-")
    assert {r.stock_date for r in spark.read.parquet(f"{newest}/stock_snapshots").collect()} == {date(2026, 3, 5)}  # only the delivered day
    assert rows(jobs.merged_stock(spark, out)) == sorted(grown, key=repr)
