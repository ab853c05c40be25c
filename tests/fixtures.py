"""A small hand-built inventory: 17 series over four days of February 2026.

The rows are made up for the tests. Each series exercises one rule; the
expected results were worked out by hand from the rules.
"""

from datetime import date

from pyspark.sql import SparkSession

STOCK_SCHEMA = "sku string, site string, on_hand double, stock_date date, loaded_at timestamp"
SEGMENT_SCHEMA = "sku string, site string, segment string, ingested_on date, comment string"

N = None
# sku, site, balances on days 20, 21, 22, 23 (None: no row; "NULL": a NULL balance)
SERIES = [
    ("K1", "N", [10, 0, 5, 0]),
    ("K1", "S", [50, 48, 46, 44]),
    ("K1", "W", [44, N, N, 44]),
    ("K2", "N", [0, 0, N, 0]),
    ("K2", "S", [N, N, 24, 20]),
    ("K3", "N", [4, 0, N, N]),
    ("K3", "S", [N, N, 46, 45]),
    ("K3", "W", [N, N, 3, -1]),
    ("K4", "N", [0, "NULL", 0, "NULL"]),
    ("K5", "N", [N, N, 47, 46]),
    ("K5", "S", [N, N, 16, 15]),
    ("K6", "N", [14, 13, 12, 10]),
    ("K6", "S", [1499, N, N, 1249]),
    ("K6", "W", [N, N, N, -2]),
    ("K7", "N", [N, N, 81, 41]),
    ("K7", "S", [N, N, N, 0]),
    (None, "N", [N, N, 6, 0]),
]

VERSIONS = [
    ("K1", "N", "B", date(2026, 2, 1)),
    ("K1", "N", "A", date(2026, 2, 10)),
    ("K1", "W", "C", date(2026, 2, 1)),
    ("K2", "N", "B", date(2026, 2, 1)),
    ("K2", "S", "D", date(2026, 2, 1)),
    ("K3", "N", "A", date(2026, 2, 1)),
    ("K3", "S", "A", date(2026, 2, 1)),
    ("K3", "S", None, date(2026, 2, 10)),
    ("K4", "N", "C", date(2026, 2, 1)),
    ("K5", "N", "D", date(2026, 3, 1)),
    ("K5", "S", "D", date(2026, 2, 1)),
    (None, "N", "A", date(2026, 2, 1)),
    ("K9", "N", "A", date(2026, 2, 1)),
]


def stock_rows():
    from datetime import datetime

    rows = []
    for sku, site, values in SERIES:
        for day, v in zip((20, 21, 22, 23), values):
            if v is None:
                continue
            bal = None if v == "NULL" else float(v)
            rows.append((sku, site, bal, date(2026, 2, day), datetime(2026, 2, day + 1, 3, 0)))
    return rows


def tables(spark: SparkSession):
    stock = spark.createDataFrame(stock_rows(), STOCK_SCHEMA)
    segments = spark.createDataFrame([(*v, None) for v in VERSIONS], SEGMENT_SCHEMA)
    return stock, segments
