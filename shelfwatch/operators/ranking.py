"""Global ranking with running totals, without funnelling rows into one task.

A window with no partition key sorts the whole input in a single task. Here
the input is range-partitioned on the sort key instead; each range partition
numbers its own rows, and a table with one row per partition (its size is the
partition count) supplies the offsets that turn local positions and sums into
global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], value: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ... in ``order``) and ``running_total`` (sum of
    ``value`` over this and all earlier rows). ``order`` must be a total order."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(df.sparkSession)
    # Checkpointed, because both uses below must see the same partitions.
    parts = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_pid").orderBy(*order)
    ranked = parts.select(
        "*",
        F.row_number().over(local).alias("_pos"),
        F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
    )
    totals = parts.groupBy("_pid").agg(F.count("*").alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"),
    )
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn("rank", (F.col("_off_n") + F.col("_pos")).cast("long"))
        .withColumn("running_total", F.col("_off_s") + F.col("_run"))
        .drop("_pid", "_pos", "_run", "_off_n", "_off_s")
    )
