"""The daily batch writes the same reports as the reports run one by one."""

import os

import compare
import pytest

from shelfwatch.plans import jobs, reports
from shelfwatch.session import fresh_path


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_daily_reports_equal_single_reports(spark, folder):
    out = fresh_path(spark, "daily_test")
    counts = {r.report: r.row_count for r in jobs.daily_inventory_reports(spark, folder, output=out).collect()}
    stock, segs = jobs._both(spark, folder)
    assert list(counts) == list(reports.report_builders())
    for name, build in reports.report_builders().items():
        expected = compare.rows_of_spark(build(stock, segs))
        written = reports.read_daily_report(spark, out, name)
        assert counts[name] == len(expected), name
        assert not compare.diff(compare.rows_of_spark(written), expected), name
        text = spark.read.option("header", "true").csv(os.path.join(reports.latest_version(spark, out, reports.SUMMARY), "csv", name))
        assert text.count() == len(expected) and text.columns == written.columns, name


def test_daily_reports_run_again_after_a_stop(spark, folder, monkeypatch):
    out = fresh_path(spark, "daily_twice")
    first = jobs.daily_inventory_reports(spark, folder, output=out).collect()
    rows = compare.rows_of_spark(reports.read_daily_report(spark, out, "replenishment_plan"))
    with monkeypatch.context() as m:
        m.setattr(reports, "export_csv", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.daily_inventory_reports(spark, folder, output=out)
    assert not compare.diff(compare.rows_of_spark(reports.read_daily_report(spark, out, "replenishment_plan")), rows)
    assert jobs.daily_inventory_reports(spark, folder, output=out).collect() == first
    assert not compare.diff(compare.rows_of_spark(reports.read_daily_report(spark, out, "replenishment_plan")), rows)


def test_daily_reports_leave_no_intermediate_table(spark, folder):
    root = spark.conf.get("spark.checkpoint.dir")
    before = {n for n in os.listdir(root) if n.startswith("daily_series")}
    jobs.daily_inventory_reports(spark, folder, output=fresh_path(spark, "daily_clean"))
    assert {n for n in os.listdir(root) if n.startswith("daily_series")} == before
