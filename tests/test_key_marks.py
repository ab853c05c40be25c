from datetime import datetime

from pyspark.sql import functions as F

from shelfwatch.operators.causes import stockout_causes
from shelfwatch.operators.key_marks import split_by_marks
from shelfwatch.operators.quality import split_repeated
from shelfwatch.operators.segments import split_classified, unified_stock


def test_no_row_of_the_keys_is_missed_and_few_others_are_kept(spark):
    rows, key = spark.range(20_000).withColumn("text", F.col("id").cast("string")), F.xxhash64("text")
    perhaps, others = split_by_marks(rows, key, rows.where("id % 100 = 7").select(key))
    found = {r.id for r in perhaps.collect()}
    assert found >= set(range(7, 20_000, 100)) and len(found) < 210
    assert found | {r.id for r in others.collect()} == set(range(20_000)) and perhaps.count() + others.count() == 20_000


STOCK = "select concat('K', id % 900) as sku, if(id % 7 = 0, null, 'S') as site, double(id % 5) as on_hand, date'2026-01-01' as stock_date, timestamp'2026-01-02' as loaded_at from range(1000)"


def test_only_days_that_repeat_are_compared(spark):
    perhaps, alone = split_repeated(spark.sql(STOCK))
    assert alone.count() >= 790 and alone.distinct().count() == alone.count()
    assert perhaps.count() + alone.count() == 1000


def test_only_stock_that_may_be_classified_is_joined(spark):
    # K1 was declassified later, K2 never had a segment, and a null site matches nothing, not even another null.
    versions = [("K1", "S", "A", "2025-01-01"), ("K1", "S", None, "2025-02-01"), ("K2", "S", None, "2025-01-01"),
                ("K3", "S", "B", "2025-01-01"), ("K3", "S", "B", "2025-01-01"), ("K7", None, "C", "2025-01-01")]
    segments = spark.createDataFrame(versions, "sku string, site string, segment string, ingested_on string").withColumn("ingested_on", F.to_date("ingested_on"))
    stock = spark.sql(STOCK).unionByName(spark.sql(STOCK).where("sku = 'K3'")).drop("loaded_at")
    perhaps, never = split_classified(stock, segments)
    assert perhaps.count() < 20 and perhaps.count() + never.count() == stock.count()
    unified = unified_stock(stock, segments)
    assert not unified.drop("segment").exceptAll(stock.select("sku", "site", "on_hand", "stock_date")).count() and unified.count() == stock.count()
    labelled = {(r.sku, r.segment) for r in unified.where("segment != 'sem segmentacao'").collect()}
    assert labelled == {("K3", "B")}


def test_causes_bring_balances_together_once(spark):
    # Made-up tables without orders.
    segments = spark.createDataFrame([], "sku string, site string, segment string, ingested_on date")
    orders = spark.createDataFrame([], "order_id long, sku string, site string, quantity double, supplier string, ordered_on date, promised_on date")
    movements = spark.createDataFrame([], "movement_id long, sku string, site string, kind string, quantity double, moved_on date, order_id long")
    plan = stockout_causes(spark.sql(STOCK), segments, orders, movements)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [sku") == 2  # the same step for both uses
