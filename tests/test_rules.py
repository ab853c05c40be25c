"""Hand-worked cases for the stock-out and replenishment rules."""

from datetime import date, datetime, timedelta

import fixtures
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import replenishment, segments, stockouts

D = {d: date(2026, 2, d) for d in (20, 21, 22, 23)}


@pytest.fixture(scope="module")
def inputs(spark):
    return fixtures.tables(spark)


def by_key(df):
    return {(r["sku"], r["site"]): r for r in df.collect()}


def test_unified_stock_keeps_every_row(inputs):
    stock, segs = inputs
    u = segments.unified_stock(stock, segs)
    assert u.count() == 41
    assert u.filter(F.col("sku") == "K9").count() == 0
    seg = {(r.sku, r.site): r.segment for r in u.select("sku", "site", "segment").distinct().collect()}
    assert seg[("K1", "N")] == "A"
    assert seg[("K3", "S")] == "sem segmentacao"
    assert seg[("K5", "N")] == "D"
    assert seg[(None, "N")] == "sem segmentacao"


def test_stockout_history(inputs):
    stock, segs = inputs
    h = by_key(stockouts.stockout_history(stock, segs))
    expected = {
        ("K1", "N"): ("A", 2, 0.5, D[21], D[23], 2, "em ruptura"),
        ("K1", "S"): ("sem segmentacao", 0, 0.0, None, None, 0, "disponivel"),
        ("K1", "W"): ("C", 0, 0.0, None, None, 0, "disponivel"),
        ("K2", "N"): ("B", 3, 1.0, D[20], D[23], 1, "em ruptura"),
        ("K2", "S"): ("D", 0, 0.0, None, None, 0, "disponivel"),
        ("K3", "N"): ("A", 1, 0.5, D[21], D[21], 1, "em ruptura"),
        ("K3", "S"): ("sem segmentacao", 0, 0.0, None, None, 0, "disponivel"),
        ("K3", "W"): ("sem segmentacao", 0, 0.0, None, None, 0, "disponivel"),
        ("K4", "N"): ("C", 2, 0.5, D[20], D[22], 2, "disponivel"),
        ("K5", "N"): ("D", 0, 0.0, None, None, 0, "disponivel"),
        ("K5", "S"): ("D", 0, 0.0, None, None, 0, "disponivel"),
        ("K6", "N"): ("sem segmentacao", 0, 0.0, None, None, 0, "disponivel"),
        ("K6", "S"): ("sem segmentacao", 0, 0.0, None, None, 0, "disponivel"),
        ("K6", "W"): ("sem segmentacao", 0, 0.0, None, None, 0, "disponivel"),
        ("K7", "N"): ("sem segmentacao", 0, 0.0, None, None, 0, "disponivel"),
        ("K7", "S"): ("sem segmentacao", 1, 1.0, D[23], D[23], 1, "em ruptura"),
        (None, "N"): ("sem segmentacao", 1, 0.5, D[23], D[23], 1, "disponivel"),
    }
    assert set(h) == set(expected)
    for key, exp in expected.items():
        r = h[key]
        got = (r.segment, r.stockout_days, r.stockout_rate, r.first_stockout, r.last_stockout,
               r.episode_count, r.current_status)
        assert got == exp, key


def test_replenishment_plan(inputs):
    stock, segs = inputs
    p = by_key(replenishment.replenishment_plan(stock, segs))
    U, I, H, M, E, S = ("ressuprimento urgente", "ressuprimento imediato", "sem historico de consumo",
                        "monitorar ressuprimento", "excesso de estoque", "estoque saudavel")
    DON, NO = "candidato a redistribuicao", "sem oportunidade clara"
    expected = {
        ("K1", "N"): (0.0, 7.5, 0.0, U, NO),
        ("K1", "S"): (44.0, 2.0, 22.0, S, DON),
        ("K1", "W"): (44.0, 0.0, None, H, DON),
        ("K2", "N"): (0.0, 0.0, None, I, NO),
        ("K2", "S"): (20.0, 4.0, 5.0, M, NO),
        ("K3", "N"): (0.0, 4.0, 0.0, U, NO),
        ("K3", "S"): (45.0, 1.0, 45.0, S, NO),
        ("K3", "W"): (-1.0, 4.0, -0.25, U, NO),
        ("K4", "N"): (None, 0.0, None, S, NO),
        ("K5", "N"): (46.0, 1.0, 46.0, E, NO),
        ("K5", "S"): (15.0, 1.0, 15.0, M, NO),
        ("K6", "N"): (10.0, 1.33, 7.5, M, NO),
        ("K6", "S"): (1249.0, 250.0, 5.0, M, NO),
        ("K6", "W"): (-2.0, 0.0, None, S, NO),
        # 41 / 40 is exactly 1.025, a half, so it rounds away from zero.
        ("K7", "N"): (41.0, 40.0, 1.03, U, DON),
        ("K7", "S"): (0.0, 0.0, None, I, NO),
        (None, "N"): (0.0, 0.0, None, I, NO),
    }
    assert set(p) == set(expected)
    for key, exp in expected.items():
        r = p[key]
        got = (r.current_stock, r.mean_consumption, r.cover_days, r.replenishment_action, r.redistribution_signal)
        assert got == exp, key


def test_plan_variants(inputs):
    stock, segs = inputs
    p30 = by_key(replenishment.replenishment_plan_excess30(stock, segs))
    assert p30[("K5", "N")].replenishment_action == "excesso de estoque"
    assert p30[("K3", "S")].replenishment_action == "excesso de estoque"
    assert p30[("K1", "S")].replenishment_action == "estoque saudavel"
    cov = by_key(replenishment.redistribution_by_cover(stock, segs))
    donors = {k for k, r in cov.items() if r.redistribution_signal == "candidato a redistribuicao"}
    assert donors == {("K1", "S"), ("K3", "S"), ("K5", "N")}


def test_stockout_by_segment(inputs):
    stock, segs = inputs
    rows = [tuple(r) for r in stockouts.stockout_by_segment(stock, segs).collect()]
    assert rows == [
        ("B", 3, 3, 100.0),
        ("A", 6, 3, 50.0),
        ("C", 6, 2, 33.33),
        ("sem segmentacao", 20, 2, 10.0),
        ("D", 6, 0, 0.0),
    ]


def test_coverage_and_matches(inputs):
    stock, segs = inputs
    cov = {r.segment_status: r.sku_count for r in segments.segment_coverage(stock, segs).collect()}
    assert cov == {"segmentacao": 5, "sem segmentacao": 4}
    m = segments.sku_match_counts(stock, segs).first()
    assert (m.stock_skus, m.matched_skus) == (7, 5)


def test_critical_stockouts_skip_stale_series(inputs):
    stock, segs = inputs
    rows = [tuple(r) for r in stockouts.critical_stockouts(stock, segs).collect()]
    assert rows == [(D[23], "N", "K1", "A", 0.0)]
    opened = by_key(stockouts.critical_open_stockouts(stock, segs))
    assert set(opened) == {("K1", "N"), ("K3", "N")}
    assert opened[("K3", "N")].open_since == D[21]


def test_transfer_candidates(inputs):
    stock, segs = inputs
    plan = replenishment.replenishment_plan(stock, segs)
    pairs = {(r.sku, r.donor_site, r.short_site) for r in replenishment.transfer_candidates(plan).collect()}
    assert pairs == {("K1", "S", "N"), ("K1", "W", "N"), ("K7", "N", "S")}


def test_stockout_recovery_time(inputs):
    stock, segs = inputs
    got = {(r.site, r.segment): tuple(r)[2:] for r in stockouts.stockout_recovery_time(stock, segs).collect()}
    assert got == {
        # K1/N: a one-day run closed by a refill, and a one-day run still open; K3/N: open since day 21.
        ("N", "A"): (1, 1.0, 1, 2, 1.0),
        # K2/N: zero on days 20, 21 and 23; the missing day 22 does not split the run.
        ("N", "B"): (0, None, None, 1, 4.0),
        # K4/N: two one-day runs, each ended by a NULL balance.
        ("N", "C"): (2, 1.0, 1, 0, None),
        # The NULL-sku series at N and K7/S end at zero.
        ("N", "sem segmentacao"): (0, None, None, 1, 1.0),
        ("S", "sem segmentacao"): (0, None, None, 1, 1.0),
    }


def test_segment_changes(spark):
    # Made-up versions: the fixture history plus a resend of the same segment
    # (no change) and two versions on one day (the smaller label is kept).
    extra = [("K2", "N", "B", date(2026, 2, 20)), ("K2", "S", "D", date(2026, 3, 1)),
             ("K2", "S", "A", date(2026, 3, 1))]
    rows = [(*v, None) for v in fixtures.VERSIONS + extra]
    segs = spark.createDataFrame(rows, fixtures.SEGMENT_SCHEMA)
    got = sorted(tuple(r) for r in segments.segment_changes(segs).collect())
    assert got == [
        ("K1", "N", date(2026, 2, 10), "B", "A"),
        ("K2", "S", date(2026, 3, 1), "D", "A"),
        ("K3", "S", date(2026, 2, 10), "A", None),
    ]


def test_cover_rounds_exact_halves(spark):
    """Cover that is exactly a half rounds away from zero.

    Made-up series: 0.4 left after 11 drops totalling 3.2 (cover 1.375, which
    a floating division puts just below the half), the same ending at -0.4,
    and 9 left after drops of 4, 2 and 2 (cover 3.375).
    """
    start = date(2026, 1, 1)
    falling = [3.6, 3.3, 3.0, 2.7, 2.4, 2.1, 1.8, 1.5, 1.2, 0.9, 0.6, 0.4]
    series = {
        ("H1", "N"): falling,
        ("H2", "N"): [round(v - 0.8, 1) for v in falling],
        ("H3", "N"): [17.0, 13.0, 11.0, 9.0],
    }
    rows = [
        (sku, site, v, start + timedelta(days=i), datetime(2026, 1, 2, 3, 0) + timedelta(days=i))
        for (sku, site), values in series.items()
        for i, v in enumerate(values)
    ]
    stock = spark.createDataFrame(rows, fixtures.STOCK_SCHEMA)
    got = {k: (r["current_stock"], r["cover_days"]) for k, r in by_key(replenishment.days_of_cover(stock)).items()}
    assert got == {
        ("H1", "N"): (0.4, 1.38),
        ("H2", "N"): (-0.4, -1.38),
        ("H3", "N"): (9.0, 3.38),
    }
