"""Reorder points and weighted stock-out cost against plain-Python versions of
the same rules, on the hand-built inventory plus a few odd rows."""

import math
import statistics
from collections import defaultdict
from datetime import date, datetime

import fixtures
import pytest

from shelfwatch.functions.policy import ReorderPolicy
from shelfwatch.operators import replenishment, stockouts

# Made-up rows for the test: a repeated row, a day restated with a second
# balance, a series with a single drop and one with a NULL site.
ODD_ROWS = [
    ("K6", "N", 13.0, date(2026, 2, 21), datetime(2026, 2, 22, 3, 0)),
    ("K1", "S", 47.5, date(2026, 2, 22), datetime(2026, 2, 25, 3, 0)),
    ("K8", "N", 9.0, date(2026, 1, 30), datetime(2026, 1, 31, 3, 0)),
    ("K8", "N", 6.5, date(2026, 2, 2), datetime(2026, 2, 3, 3, 0)),
    ("K8", "N", 0.0, date(2026, 2, 3), datetime(2026, 2, 4, 3, 0)),
    ("K8", "N", 0.0, date(2026, 2, 3), datetime(2026, 2, 4, 3, 0)),
    ("K1", None, 3.0, date(2026, 2, 20), datetime(2026, 2, 21, 3, 0)),
    ("K1", None, 1.0, date(2026, 2, 21), datetime(2026, 2, 22, 3, 0)),
    ("K1", None, 0.0, date(2026, 2, 22), datetime(2026, 2, 23, 3, 0)),
]
EXTRA_VERSIONS = [("K8", "N", "A", date(2026, 1, 5)), ("K1", "S", "B", date(2026, 2, 1))]

Z = {"A": 2.33, "B": 1.65, "C": 1.28, "D": 0.84}
WEIGHTS = {"A": 4, "B": 3, "C": 2, "D": 1}


def half_away(x, digits=2):
    if x is None:
        return None
    s = 10.0**digits
    return math.copysign(math.floor(abs(x) * s + 0.5), x) / s


@pytest.fixture(scope="module")
def inputs(spark):
    rows = fixtures.stock_rows() + ODD_ROWS
    versions = fixtures.VERSIONS + EXTRA_VERSIONS
    stock = spark.createDataFrame(rows, fixtures.STOCK_SCHEMA)
    segs = spark.createDataFrame([(*v, None) for v in versions], fixtures.SEGMENT_SCHEMA)
    return rows, versions, stock, segs


def current_segments(versions):
    best = {}
    for sku, site, seg, day in versions:
        rank = (-day.toordinal(), seg is None, seg or "")
        if (sku, site) not in best or rank < best[(sku, site)][0]:
            best[(sku, site)] = (rank, seg)
    return {k: v[1] for k, v in best.items()}


def segment_of(key, cur):
    if key[0] is None or key[1] is None:
        return "sem segmentacao"
    seg = cur.get(key)
    return "sem segmentacao" if seg is None else seg


def brute_reorder(rows, versions, lead):
    cur = current_segments(versions)
    series = defaultdict(list)
    for sku, site, bal, day, _ in rows:
        series[(sku, site)].append((day, bal is not None, bal if bal is not None else 0.0, bal))
    out = {}
    for key, vals in series.items():
        vals.sort()
        bals = [v[3] for v in vals]
        drops = [p - c for p, c in zip(bals, bals[1:]) if p is not None and c is not None and c < p]
        seg = segment_of(key, cur)
        z = Z.get(seg, 1.65)
        mean = sum(drops) / len(drops) if drops else None
        sd = statistics.stdev(drops) if len(drops) >= 2 else None
        safety = z * sd * math.sqrt(lead) if sd is not None else None
        rop = half_away(mean * lead + safety) if safety is not None else None
        current = bals[-1]
        order = current <= rop if current is not None and rop is not None else None
        out[key] = (seg, current, len(drops), half_away(mean), half_away(sd), half_away(safety), rop, order)
    return out


@pytest.mark.parametrize("lead", [7.0, 3.0])
def test_reorder_point_matches_brute_force(inputs, lead):
    rows, versions, stock, segs = inputs
    got = replenishment.reorder_point(stock, segs, ReorderPolicy(lead_time_days=lead)).collect()
    expected = brute_reorder(rows, versions, lead)
    assert len(got) == len(expected)
    for r in got:
        exp = expected[(r.sku, r.site)]
        vals = (r.segment, r.current_stock, r.drop_count, r.mean_consumption, r.consumption_stddev,
                r.safety_stock, r.reorder_point, r.order_now)
        for g, e in zip(vals, exp):
            assert g == (pytest.approx(e, abs=1e-9) if isinstance(e, float) else e), (r, exp)


def test_reorder_point_worked_case(inputs):
    _, _, stock, segs = inputs
    r = {(x.sku, x.site): x for x in replenishment.reorder_point(stock, segs).collect()}
    # K6/N: 14, 13, 13 (repeated), 12, 10 gives drops 1, 1, 2 (the repeat is no drop).
    k6 = r[("K6", "N")]
    assert k6.drop_count == 3 and k6.mean_consumption == 1.33
    sd = statistics.stdev([1.0, 1.0, 2.0])
    assert k6.reorder_point == half_away(4.0 / 3.0 * 7 + 1.65 * sd * math.sqrt(7))
    assert k6.order_now is True
    # K8/N is critical with drops 2.5 and 6.5 and is empty now.
    k8 = r[("K8", "N")]
    assert (k8.segment, k8.drop_count, k8.mean_consumption) == ("A", 2, 4.5)
    assert k8.safety_stock == half_away(2.33 * statistics.stdev([2.5, 6.5]) * math.sqrt(7))
    assert k8.order_now is True
    # One drop: no measurable spread.
    k5 = r[("K5", "S")]
    assert k5.drop_count == 1 and k5.safety_stock is None and k5.reorder_point is None and k5.order_now is None


def test_reorder_policy_rejects_bad_lead_time():
    with pytest.raises(ValueError):
        ReorderPolicy(lead_time_days=0)


def brute_cost(rows, versions):
    cur = current_segments(versions)
    acc = defaultdict(lambda: [0, 0, 0])
    for sku, site, bal, day, _ in rows:
        month = date(day.year, day.month, 1)
        a = acc[(site, month)]
        if bal == 0:
            seg = segment_of((sku, site), cur)
            a[0] += 1
            a[1] += seg == "A"
            a[2] += WEIGHTS.get(seg, 1)
    totals = defaultdict(int)
    for (site, month), a in acc.items():
        totals[month] += a[2]
    out = {}
    for (site, month), a in acc.items():
        share = half_away(a[2] * 100.0 / totals[month]) if totals[month] else None
        rank = 1 + sum(1 for (s2, m2), b in acc.items() if m2 == month and b[2] > a[2])
        out[(site, month)] = (a[0], a[1], a[2], share, rank)
    return out


def test_stockout_cost_matches_brute_force(inputs):
    rows, versions, stock, segs = inputs
    got = stockouts.stockout_cost_by_site(stock, segs).collect()
    expected = brute_cost(rows, versions)
    assert len(got) == len(expected)
    for r in got:
        exp = expected[(r.site, r.month)]
        assert (r.stockout_rows, r.critical_stockout_rows, r.weighted_stockout_days, r.cost_share_pct,
                r.cost_rank) == exp, (r, exp)


def test_stockout_cost_worked_case(inputs):
    _, _, stock, segs = inputs
    r = {(x.site, x.month): x for x in stockouts.stockout_cost_by_site(stock, segs).collect()}
    # January holds only K8/N, critical and never empty then.
    jan = r[("N", date(2026, 1, 1))]
    assert (jan.stockout_rows, jan.weighted_stockout_days, jan.cost_share_pct, jan.cost_rank) == (0, 0, None, 1)
    # February at N: K1 (A) twice, K2 (B) three times, K3 (A) once, K4 (C) twice,
    # K8 (A) twice as a repeated row, and the NULL-sku series (unclassified) once.
    feb = r[("N", date(2026, 2, 1))]
    assert feb.stockout_rows == 11
    assert feb.critical_stockout_rows == 5
    assert feb.weighted_stockout_days == 2 * 4 + 3 * 3 + 4 + 2 * 2 + 2 * 4 + 1
    assert feb.cost_rank == 1
