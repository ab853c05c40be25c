"""Random small inventories: the Spark operators agree with the plain SQL.

Each example is a made-up stock table with NULL keys and balances, repeated
rows, restated days and negative balances, plus a made-up segment history
with ties, NULL segments and keys that match no stock.
"""

from datetime import date, datetime, timedelta

import compare
import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwatch.operators import plain_sql as R
from shelfwatch.operators import replenishment, series, stockouts

SKUS = ["K1", "K2", "K3", None]
SITES = ["N", "S", None]
BALANCES = [None, 0.0, 0.0, 0.0, -1.0, 0.5, 2.0, 3.0, 5.0, 12.0, 40.0]
SEGMENTS = ["A", "B", "C", "D", None, "a"]
START = date(2026, 1, 28)

stock_row = st.tuples(
    st.sampled_from(SKUS), st.sampled_from(SITES), st.sampled_from(BALANCES), st.integers(0, 9),
)
version_row = st.tuples(
    st.sampled_from(["K1", "K2", "K3", "K9"]), st.sampled_from(["N", "S"]), st.sampled_from(SEGMENTS),
    st.integers(0, 3),
)
tables = st.tuples(
    st.lists(stock_row, min_size=1, max_size=40),
    st.lists(version_row, max_size=8),
    st.integers(0, 3),
)

CASES = [
    ("stockout_history", stockouts.stockout_history, R.STOCKOUT_HISTORY),
    ("replenishment_plan", replenishment.replenishment_plan, R.REPLENISHMENT_PLAN),
    ("reorder_point", replenishment.reorder_point, R.REORDER_POINT),
    ("stockout_recovery_time", stockouts.stockout_recovery_time, R.STOCKOUT_RECOVERY_TIME),
    ("stockout_cost_by_site", stockouts.stockout_cost_by_site, R.STOCKOUT_COST_BY_SITE),
    ("episode_starts", lambda s, g: series.episode_starts(s), R.EPISODE_STARTS),
]


def build(draw_stock, draw_versions, repeats):
    stock = [(sku, site, bal, START + timedelta(days=d), datetime(2026, 2, 9, 3, 0)) for sku, site, bal, d in draw_stock]
    stock += stock[:repeats]
    versions = [(sku, site, seg, date(2026, 1, 1) + timedelta(days=10 * d), None) for sku, site, seg, d in draw_versions]
    return stock, versions


def duck(stock, versions):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cols = list(zip(*stock))
    con.register("stock_snapshots", pa.table({
        "sku": pa.array(cols[0], pa.string()), "site": pa.array(cols[1], pa.string()),
        "on_hand": pa.array(cols[2], pa.float64()), "stock_date": pa.array(cols[3], pa.date32()),
        "loaded_at": pa.array(cols[4], pa.timestamp("us", tz="UTC")),
    }))
    vcols = list(zip(*versions)) if versions else [[], [], [], [], []]
    con.register("segment_history", pa.table({
        "sku": pa.array(vcols[0], pa.string()), "site": pa.array(vcols[1], pa.string()),
        "segment": pa.array(vcols[2], pa.string()), "ingested_on": pa.array(vcols[3], pa.date32()),
        "comment": pa.array(vcols[4], pa.string()),
    }))
    return con


@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_operator_matches_sql_on_random_tables(spark, name, op, sql):
    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck), derandomize=True)
    @given(tables)
    def check(t):
        stock, versions = build(*t)
        s = spark.createDataFrame(stock, "sku string, site string, on_hand double, stock_date date, loaded_at timestamp")
        g = spark.createDataFrame(versions, "sku string, site string, segment string, ingested_on date, comment string")
        df = op(s, g)
        cols, expected = compare.rows_of_duck(duck(stock, versions), sql)
        assert list(df.columns) == list(cols)
        problems = compare.diff(compare.rows_of_spark(df), expected)
        assert not problems, "\n".join(problems)

    check()
