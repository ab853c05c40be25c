"""A table of which every batch writes only the keys that it touched."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.plans.reports import VERSION_PREFIX, VersionedTable, _fs

WHOLE = "z"  # begins the token of a version that holds the whole table; other tokens are hexadecimal and sort before


def complete_versions(spark: SparkSession, root: str, inside: str = "") -> list[str]:
    """The versions that make up the table: the newest whole one, if any, and one for each later batch.
    ``inside`` is the table's folder in a version that has several."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith(VERSION_PREFIX)
                   and fs.exists(path(s.getPath(), os.path.join(inside, "_SUCCESS"))))
    whole = max((i for i, n in enumerate(names) if f"-{WHOLE}" in n), default=0)
    of_batch = {n.split("-")[0]: n for n in names[whole:]}  # of a batch that ran twice, one attempt
    return list(of_batch.values())


def batch_of(version: str) -> int:
    return int(version[len(VERSION_PREFIX):].split("-")[0])


def newest_rows(spark: SparkSession, root: str, keys: list[str], few_keys: bool = False, inside: str = "",
                touched: DataFrame | None = None, combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Each key's rows from the last complete version that has the key; with ``combine``, what it makes of the rows of all versions."""
    names = complete_versions(spark, root, inside)
    if not names:
        raise FileNotFoundError(f"no complete batch below {root}")
    rows = spark.read.parquet(*(os.path.join(root, n, inside) for n in names))
    columns = rows.columns
    rows = rows.withColumn("_version", F.regexp_extract("_metadata.file_path", f"/({VERSION_PREFIX}[^/]+)/", 1))
    if touched is not None:
        renamed = {c: f"_{c}" for c in touched.columns}
        rows = rows.join(touched.withColumnsRenamed(renamed), reduce(and_, (F.col(c).eqNullSafe(F.col(o)) for c, o in renamed.items())), "left_semi")
    if len(names) == 1:
        return rows.select(columns)
    if combine is not None:
        return combine(rows.select(columns)).select(columns)
    if few_keys:
        last = rows.groupBy(*(F.col(c).alias(f"_{c}") for c in keys)).agg(F.max("_version").alias("_last"))
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys))
        return rows.join(last, same & (F.col("_version") == F.col("_last")), "left_semi").select(columns)
    newest = Window.partitionBy(*keys).orderBy(F.desc("_version"))
    return rows.withColumn("_age", F.rank().over(newest)).where("_age = 1").select(columns)


class KeyedTable:
    """Rows by key, in one folder for each batch. A key's rows are those of the last batch that wrote it.

    A small batch thus writes little, however large the table is, and a batch that is run again after a failure
    changes nothing. After ``merge_after`` batches, the whole table is written once, so that
    readers never have more folders than that to look through. Of the folders before it, those that this object
    wrote are removed once a further whole version exists.
    """

    def __init__(self, root: str, keys: list[str], merge_after: int = 30, few_keys: bool = False,
                 combine: Callable[[DataFrame], DataFrame] | None = None):
        """``few_keys`` says that each key has many rows, which are then not sorted to find the newest.

        With ``combine``, a batch adds to what earlier ones wrote of a key instead of replacing it. The function makes one
        row per key of the rows of several batches.
        """
        self.root, self.keys, self.merge_after, self.few_keys, self.combine = root, keys, merge_after, few_keys, combine
        self._versions = VersionedTable(root)
        self._old: list[str] = []

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Replace all rows of the keys that ``rows`` has, or add to them. Returns ``rows`` read back."""
        spark = rows.sparkSession
        self._versions.check(spark, batch_id)
        written = self._versions.add(rows, batch_id)
        if len(complete_versions(spark, self.root)) > self.merge_after:
            self._versions.add(self.read(spark), batch_id, WHOLE)
            self._versions.remove(spark, self._old)
            self._old = self._versions.written[:-1]
        return written

    def read(self, spark: SparkSession, touched: DataFrame | None = None) -> DataFrame:
        """The table as it stands after the last complete batch; with ``touched``, only rows whose values are among its own."""
        return newest_rows(spark, self.root, self.keys, self.few_keys, touched=touched, combine=self.combine)
