"""Supplier times and promises, worked out by hand on made-up orders."""

from datetime import date

from shelfwatch.operators.suppliers import supplier_performance

ORDERS = "order_id long, sku string, site string, supplier string, quantity double, ordered_on date, promised_on date"
MOVEMENTS = "movement_id long, sku string, site string, kind string, quantity double, moved_on date"
day = lambda d: date(2026, 1, d)


def test_open_orders_do_not_make_a_supplier_fast(spark):
    # Each order is for an item of its own: placed, promised, complete (None: never), followed to day 31.
    given = {"quick": [(2, 5, 4), (2, 4, 6), (3, 9, 5), (3, None, 7)],  # after 2, 4, 2 and 4 days; one of three promises broken
             "slow": [(2, 5, 4), (2, 5, None), (2, 5, None), (30, 31, None)],  # two open for 29 days, one for a day
             None: [(5, 8, 8)]}
    orders, moves = [], [(0, "other", "S", "saida", 1.0, day(1))]
    for supplier, cases in given.items():
        for placed, promised, complete in cases:
            i = len(orders) + 1
            orders.append((i, f"K{i}", "S", supplier, 2.0, day(placed), promised and day(promised)))
            moves.append((2 * i, f"K{i}", "S", "saida", 1.0, day(31)))
            if complete:
                moves.append((2 * i + 1, f"K{i}", "S", "entrada", 2.0, day(complete)))
    orders += [(90, "other", "S", "quick", 2.0, date(2025, 6, 1), day(1)),  # placed before the first movement
               (91, "unmoved", "S", "quick", 2.0, day(2), day(3))]  # nothing is known of this item
    got = supplier_performance(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(moves, MOVEMENTS))
    assert {tuple(r) for r in got.collect()} == {
        ("quick", 6, 2, 3, 2 / 3, 2, 4), ("slow", 4, 3, 4, 0.25, None, None), (None, 1, 0, 1, 1.0, 3, 3)}


def test_empty_tables(spark):
    orders, moves = spark.createDataFrame([(1, "K", "S", "P", 1.0, day(1), day(2))], ORDERS), spark.createDataFrame([], MOVEMENTS)
    assert supplier_performance(orders.limit(0), moves).count() == 0
    assert tuple(supplier_performance(orders, moves).first()) == ("P", 1, 1, 0, None, None, None)
