"""Writing results: report tables, CSV exports and the daily batch run.

Outputs never replace or delete existing files. Spark's commit protocol makes a
table appear whole or not at all. Jobs and streams that run again into the same
output folder write a new version below it, and readers take the newest
complete one; so a run that was stopped midway is simply started again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.operators import replenishment, segments, series, stockouts
from shelfwatch.session import fresh_path
from shelfwatch.sources.csv_text import read_text, write_text

def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the table read back.

    Fails when ``path`` already exists, so nothing written before is lost. Parquet
    files are packed with zstd, which takes far less space than Spark's default.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    (writer.option("compression", "zstd") if fmt == "parquet" else writer).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


VERSION_PREFIX = "v="


def latest_version(spark: SparkSession, root: str, last: str = "") -> str | None:
    """The newest completely written version folder below ``root``, or None.

    Versions are named ``v=<batch, zero-padded>-<token>``, so the newest batch
    sorts last; a folder counts only once Spark's commit marker is in it. In a
    version of several tables, ``last`` names the one that is written last.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), os.path.join(last, "_SUCCESS")))
    )
    return os.path.join(root, names[-1]) if names else None


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table below {root}")
    return spark.read.format(fmt).load(path)


def _version_path(root: str, number: int, mark: str = "") -> str:
    return os.path.join(root, f"{VERSION_PREFIX}{number:012d}-{mark}{uuid.uuid4().hex[:12]}")


def next_version(spark: SparkSession, root: str, last: str = "", mark: str = "") -> str:
    """The folder for the version after the newest one below ``root``; ``mark`` begins its token."""
    newest = latest_version(spark, root, last)
    return _version_path(root, 0 if newest is None else _batch_of(newest) + 1, mark)


def _batch_of(version_path: str) -> int:
    return int(os.path.basename(version_path)[len(VERSION_PREFIX):].split("-")[0])


class VersionedTable:
    """A table that a stream rewrites after every batch.

    Each write goes to a new folder ``<root>/v=<batch>-<token>``, so a replayed
    batch or a reader in the middle of a read never sees files disappear. The
    versions this object wrote earlier in the same run are removed once two
    newer ones exist; versions left by earlier runs stay untouched.
    """

    KEEP = 2

    def __init__(self, root: str, fmt: str = "parquet"):
        self.root = root
        self.fmt = fmt
        self.written: list[str] = []

    def check(self, spark: SparkSession, batch_id: int) -> None:
        """Raise when the folder already holds a version of a later batch: the output then belongs
        to another checkpoint, whose batch numbers would shadow this one's."""
        if not self.written:
            newest = latest_version(spark, self.root)
            if newest is not None and _batch_of(newest) > batch_id:
                raise ValueError(f"{self.root} holds results of a later batch; use one output folder per checkpoint")

    def add(self, df: DataFrame, batch_id: int, mark: str = "") -> DataFrame:
        """Write ``df`` as a version of ``batch_id`` and return it read back. ``mark`` begins the version's token."""
        path = _version_path(self.root, batch_id, mark)
        out = write_table(df, path, self.fmt)
        self.written.append(path)
        return out

    def remove(self, spark: SparkSession, paths: list[str]) -> None:
        """Delete versions that this object wrote."""
        for path in paths:
            if path in self.written:
                fs, p = _fs(spark, path)
                fs.delete(p, True)
                self.written.remove(path)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the table's newest version, that of ``batch_id``, and return it read back."""
        self.check(df.sparkSession, batch_id)
        out = self.add(df, batch_id)
        self.remove(df.sparkSession, self.written[:-self.KEEP])
        return out


def _double_text(c: F.Column) -> F.Column:
    """A double as the shortest text that reads back as the same number: ``24.8``,
    ``0.0``, without exponent between 1e-20 and 1e20."""
    text, size = c.cast("string"), F.abs(c)
    plain = F.when(size >= 1, text.try_cast("decimal(38,17)").cast("string")).otherwise(text.try_cast("decimal(38,37)").cast("string"))
    plain = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E") & size.between(1e-20, 1e20), plain).otherwise(text)


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = _double_text(c.cast("double"))
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write ``df`` as UTF-8 CSV into the new folder ``path``, one header line
    per file, and return the rows read back with the original column names and
    types.

    Dates are ``yyyy-mm-dd``, doubles in shortest form, NULL an empty field;
    fields holding commas, quotes or line breaks are quoted. The export keeps
    the report's partitioning, so a large report is written by many tasks.
    ``compression`` may be ``gzip``, for files named ``.csv.gz``.
    """
    schema = df.schema
    write_text(_as_text(df), path, compression)
    back = read_text(df.sparkSession, path)
    return back.select(*[_from_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def _from_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(c, dtype)
    return c.try_cast(dtype)


def report_builders() -> dict:
    """The daily reports, by name, as functions of (stock, segments)."""
    return {
        "unified_stock": segments.unified_stock,
        "segment_coverage": segments.segment_coverage,
        "stockout_by_segment": stockouts.stockout_by_segment,
        "critical_stockouts": lambda s, g: stockouts.critical_stockouts(s, g, segment="A"),
        "stockout_history": stockouts.stockout_history,
        "replenishment_plan": replenishment.replenishment_plan,
    }


SUMMARY = "summary"  # the daily batch's last table: with it, the batch is complete


def daily_inventory_reports(spark: SparkSession, stock: DataFrame, segment_history: DataFrame,
                            output_dir: str) -> DataFrame:
    """Build the unified base and the five reports, write each as a Parquet
    table and export each as gzipped CSV, into a new version below ``output_dir``.
    Returns ``report, row_count`` (rows written).

    Readers (:func:`read_daily_report`) keep the version before until the new one
    is complete. The stock table is read three times in all: for the row-level
    unified base, for the latest day's critical rows, and once for the per-series
    table (written below the checkpoint folder) that segment coverage, the
    rates per segment, the stock-out history and the plan are all built from,
    and which is removed again at the end.
    """
    version = next_version(spark, output_dir, SUMMARY)
    series_path = fresh_path(spark, "daily_series")
    try:
        per_series = write_table(series.segmented_series(stock, segment_history), series_path)
        builds = {
            "unified_stock": segments.unified_stock(stock, segment_history),
            "segment_coverage": segments.segment_coverage(per_series, segment_history),
            "stockout_by_segment": stockouts.stockout_by_segment_of(per_series),
            "critical_stockouts": stockouts.critical_stockouts(stock, segment_history, segment="A"),
            "stockout_history": stockouts.stockout_history_of(per_series),
            "replenishment_plan": replenishment.replenishment_plan_of(per_series),
        }
        counts = []
        for name, report in builds.items():
            table = write_table(report, os.path.join(version, "tables", name))
            export_csv(table, os.path.join(version, "csv", name), "gzip")
            counts.append((name, table.count()))
    finally:
        fs, p = _fs(spark, series_path)
        fs.delete(p, True)
    summary = spark.createDataFrame(counts, "report string, row_count bigint")
    return write_table(summary.coalesce(1), os.path.join(version, SUMMARY))


def read_daily_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """A report of the newest complete daily batch."""
    version = latest_version(spark, output_dir, SUMMARY)
    if version is None:
        raise FileNotFoundError(f"no complete daily batch below {output_dir}")
    return spark.read.parquet(os.path.join(version, "tables", name))
