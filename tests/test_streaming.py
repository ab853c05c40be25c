"""The stock stream keeps its tables equal to the batch reports, across late
rows and a stop and restart from the checkpoint."""

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

import compare
from shelfwatch.operators import series, stockouts
from shelfwatch.streaming import stock_state
from shelfwatch.plans.keyed_table import KeyedTable, complete_versions
from shelfwatch.streaming.stock_state import STOCK_SCHEMA

# Made-up arrivals: (file, sku, site, on_hand, day of January 2026).
ARRIVALS = [
    (0, "A1", "S", 5.0, 1), (0, "A1", "S", 0.0, 3), (0, "B1", "S", 0.0, 1), (0, "B1", "S", 0.0, 1),
    (1, "A1", "S", 0.0, 4), (1, "A1", "S", 4.0, 6), (1, None, "S", 0.0, 2),
    # A late zero for day 2 makes the day-3 start a continuation of a day-2 start.
    (2, "A1", "S", 0.0, 2), (2, "B1", "S", 7.0, 2), (2, "B1", "S", float("nan"), 3),
    (3, "A1", "S", 0.0, 7), (3, "C1", "T", 3.0, 5),
]
SEGMENTS = [("A1", "S", "A", date(2025, 12, 1)), ("B1", "S", "A", date(2025, 12, 1))]


def write_files(spark, files, source):
    for f in files:
        rows = [(s, t, v, date(2026, 1, d), datetime(2026, 1, 10 + f)) for (i, s, t, v, d) in ARRIVALS if i == f]
        spark.createDataFrame(rows, STOCK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(source, f"wave{f}"))


@pytest.fixture(scope="module")
def streamed(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    staging, source = os.path.join(work, "staging"), os.path.join(work, "source")
    os.makedirs(source)
    write_files(spark, range(4), staging)
    segs = spark.createDataFrame(SEGMENTS, "sku string, site string, segment string, ingested_on date")
    tables = ["current_stock", "stockout_history", "stockout_by_segment", "critical_alerts"]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def deliver(f):
        part = [p for p in os.listdir(os.path.join(staging, f"wave{f}")) if p.endswith(".parquet")][0]
        os.link(os.path.join(staging, f"wave{f}", part), os.path.join(source, f"arrival-{f}.parquet"))

    for f in (0, 1):
        deliver(f)
    stock_state.run_stock_stream(spark, source, out, ckpt, tables, lambda: segs)
    first_alerts = {tuple(r) for r in stock_state.read_result(spark, out, "critical_alerts").collect()}
    for f in (2, 3):
        deliver(f)
    stock_state.run_stock_stream(spark, source, out, ckpt, tables, lambda: segs)
    batch = spark.read.parquet(source).withColumn(
        "on_hand", F.when(F.isnan("on_hand"), None).otherwise(F.col("on_hand")))
    return spark, out, batch, segs, first_alerts


def rows(df):
    return compare.rows_of_spark(df)


def test_tables_equal_batch_reports(streamed):
    spark, out, batch, segs, _ = streamed
    checks = {
        "current_stock": series.current_stock(batch),
        "stockout_history": stockouts.stockout_history(batch, segs),
        "stockout_by_segment": stockouts.stockout_by_segment(batch, segs),
    }
    for name, expected in checks.items():
        assert not compare.diff(rows(stock_state.read_result(spark, out, name)), rows(expected)), name


def test_late_row_moves_an_alert(streamed):
    spark, out, batch, segs, first_alerts = streamed
    final = {tuple(r) for r in stock_state.read_result(spark, out, "critical_alerts").collect()}
    assert ("A1", "S", date(2026, 1, 3)) in first_alerts
    assert ("A1", "S", date(2026, 1, 3)) not in final
    assert ("A1", "S", date(2026, 1, 2)) in final
    assert ("A1", "S", date(2026, 1, 7)) in final
    logged = stock_state.alert_log(spark, out).select("sku", "site", "stock_date").collect()
    assert len(logged) == len({tuple(r) for r in logged})


def test_an_alert_withdrawn_and_restored_is_logged_once(spark):
    segs = spark.createDataFrame(SEGMENTS, "sku string, site string, segment string, ingested_on date")
    out = os.path.join(tempfile.mkdtemp(prefix="alerts-"), "out")
    # The late zero of day 2 takes over the start from day 3; the later balance of day 2 gives it back.
    rows = [("A1", "S", date(2026, 1, 3), 0.0, 1), ("A1", "S", date(2026, 1, 2), 0.0, 1), ("A1", "S", date(2026, 1, 2), 4.0, 1)]
    for batch in range(3):
        sink = stock_state.StockStateSink(out, ["critical_alerts"], lambda: segs)
        sink(spark.createDataFrame(rows[:batch + 1], "sku string, site string, stock_date date, on_hand double, copies long"), batch)
    logged = [(r.stock_date.day, r.batch_id) for r in stock_state.alert_log(spark, out).collect()]
    assert sorted(logged) == [(2, 1), (3, 0)]


def test_a_small_batch_writes_little(spark, tmp_path):
    out = str(tmp_path / "out")
    columns = "sku string, site string, stock_date date, on_hand double, copies long"
    segs = spark.createDataFrame(SEGMENTS, "sku string, site string, segment string, ingested_on date")
    sink = stock_state.StockStateSink(out, ["current_stock", "stockout_history"], lambda: segs)
    many = [(f"K{i}", "S", date(2026, 1, 1), float(i), 1) for i in range(500)]
    sink(spark.createDataFrame(many, columns), 0)
    sink(spark.createDataFrame([("K7", "S", date(2026, 1, 2), 0.0, 2), (None, "S", date(2026, 1, 2), 1.0, 1)], columns), 1)
    for table, rows_written in (("groups", 2), ("series", 2)):
        last = max(n for n in os.listdir(os.path.join(out, table)) if n.startswith("v="))
        assert spark.read.parquet(os.path.join(out, table, last)).count() == rows_written
    now = {r.sku: r.current_stock for r in stock_state.read_result(spark, out, "current_stock").collect()}
    assert now == {**{f"K{i}": float(i) for i in range(500)}, "K7": 0.0, None: 1.0}
    assert stock_state.read_result(spark, out, "stockout_history").where("sku = 'K7'").first().stockout_days == 2


@pytest.mark.parametrize("few_keys", [False, True])
def test_keyed_table_merges_and_survives_replays(spark, tmp_path, few_keys):
    table = KeyedTable(str(tmp_path / "t"), ["k"], merge_after=3, few_keys=few_keys)
    want = {}
    for batch in range(12):
        rows = [(batch % 5, batch, 1), (batch % 5, batch, 2), (None, batch, 1)]
        want.update({batch % 5: batch, None: batch})
        for attempt in range(1 + (batch == 6)):  # batch 6 runs twice
            table.write(spark.createDataFrame(rows, "k int, batch int, n int"), batch)
        got = sorted((str(r.k), r.batch, r.n) for r in table.read(spark).collect())
        assert got == sorted((str(k), b, n) for k, b in want.items() for n in ((1, 2) if k is not None else (1,)))
        assert len(complete_versions(spark, table.root)) <= 3
    assert len([n for n in os.listdir(table.root) if n.startswith("v=")]) < 12
    with pytest.raises(ValueError):
        KeyedTable(table.root, ["k"]).write(table.read(spark), 3)
