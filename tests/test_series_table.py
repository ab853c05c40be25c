"""Reports over the table stored by series: equal results, and no shuffle of the stock rows."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import series
from shelfwatch.plans import jobs
from shelfwatch.sources.series_table import add_new_days, save_by_series


def rows(df):
    return sorted(df.collect(), key=str)


@pytest.fixture
def table(spark):
    name = f"series_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"drop table if exists {name}")


@pytest.mark.parametrize("report", [series.stockout_summary, series.current_stock, series.mean_consumption, series.stock_changes])
def test_reports_agree_without_a_shuffle(spark, data_root, tmp_path, table, report):
    stock = jobs.stock(spark, os.path.join(data_root, "odd"))
    saved = save_by_series(stock, table, 4, str(tmp_path / "table"))
    assert saved.agg(F.sum("copies")).first()[0] == stock.count() > saved.count()
    found = report(saved)
    assert rows(found) == rows(report(stock))
    if report is not series.stock_changes:  # which spreads repeated rows over tasks
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_new_days_are_added_once(spark, data_root, tmp_path, table):
    stock = jobs.stock(spark, os.path.join(data_root, "odd"))
    until = F.lit(dt.date(2026, 1, 31))
    save_by_series(stock.where(F.col("stock_date") <= until), table, 4, str(tmp_path / "table"))
    for _ in range(2):
        saved = add_new_days(stock, table)
        assert rows(series.stockout_summary(saved)) == rows(series.stockout_summary(stock))
    assert "Exchange" not in series.stockout_summary(saved)._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(Exception, match="already exists"):
        save_by_series(stock, table, 4)


def test_an_empty_table_takes_rows(spark, data_root, tmp_path, table):
    stock = jobs.stock(spark, os.path.join(data_root, "odd"))
    assert save_by_series(stock.limit(0), table, 2, str(tmp_path / "table")).count() == 0
    assert rows(series.current_stock(add_new_days(stock, table))) == rows(series.current_stock(stock))
