"""Reconciled balances and repaired keys, worked out by hand."""

from datetime import date, datetime

from shelfwatch.operators.key_repair import lost_keys, repaired_history
from shelfwatch.operators.reconciliation import stock_reconciliation


def test_differences_that_movements_do_not_explain(spark):
    # Made-up balances by day, and movements.
    held = [(1, 10.0), (3, 8.0), (4, None), (6, 9.0), (7, 5.0)]
    moved = [(1, "saida", 4.0), (2, "saida", 3.0), (3, "entrada", 1.0), (4, "entrada", 1.0), (5, "saida", None), (7, "saida", 3.0), (8, "saida", 9.0)]
    stock = spark.createDataFrame([("K", "S", v, date(2026, 1, d), datetime(2026, 1, 9)) for d, v in held],
                                  "sku string, site string, on_hand double, stock_date date, loaded_at timestamp")
    movements = spark.createDataFrame([("K", "S", k, q, date(2026, 1, d)) for d, k, q in moved],
                                      "sku string, site string, kind string, quantity double, moved_on date")
    assert [tuple(r) for r in stock_reconciliation(stock, movements).collect()] == [
        ("K", "S", date(2026, 1, 6), date(2026, 1, 7), 9.0, 0.0, 3.0, 5.0, -1.0)]


def test_keys_typed_differently_are_repaired(spark):
    key = "sku string, site string"
    stock = spark.createDataFrame([("K1", "São"), ("K1", "São"), ("K2", "S"), ("k2", "S"), ("K3", "S"), (None, "S")], key)
    typed = [("k1 ", "SÃO", "A"), ("k1 ", "SÃO", "A"), ("K2 ", "S", "B"), ("K3", "S", "C"), ("K4", "S", "D")]
    segments = spark.createDataFrame(typed, f"{key}, segment string")
    lost = lost_keys(segments, stock)
    assert {tuple(r) for r in lost.collect()} == {
        ("k1 ", "SÃO", "repaired", "K1", "São", 2), ("K2 ", "S", "ambiguous", None, None, 1), ("K4", "S", "not_stocked", None, None, 1)}
    repaired = repaired_history(segments, lost)
    assert sorted(map(tuple, repaired.collect())) == sorted([("K1", "São", "A")] * 2 + typed[2:])
    assert lost_keys(repaired, stock).where("status = 'repaired'").count() == 0
