"""Keeping stock reports current as stock rows arrive.

Rows arrive in load order, so late rows land inside a series' past. The stream keeps every
series' history in a form that rows can be added to in any order
(:mod:`shelfwatch.operators.zero_runs`, and the latest balance). Each batch writes what its own rows add, so
neither the rows nor the histories of earlier batches are written again. For the stock-out history, the series that a
batch touched are then worked out from their histories, and only they are written. Batches are told apart by
their number: one that is run again after a failure counts once, and a stopped query resumes after its last
committed batch with nothing lost or counted twice. Each batch writes
new folders, so nothing a reader may be reading is ever replaced in place.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null
from shelfwatch.functions.policy import DEFAULT_POLICY
from shelfwatch.operators import series, stockouts, zero_runs
from shelfwatch.operators.segments import join_segment, latest_segment
from shelfwatch.plans.reports import VersionedTable, _fs, read_latest, write_table
from shelfwatch.plans.keyed_table import KeyedTable

STOCK_SCHEMA = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("on_hand", T.DoubleType()),
    T.StructField("stock_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])

GROUPS = "groups"


def stock_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stock rows read as a stream of Parquet files from ``source_dir``, with
    NaN and infinite balances as NULL."""
    reader = spark.readStream.schema(STOCK_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(source_dir)
    return raw.select("sku", "site", finite_or_null(F.col("on_hand")).alias("on_hand"), "stock_date")


def latest_balances(parts: DataFrame) -> DataFrame:
    """The latest of several latest balances of each series."""
    return series.current_stock(parts.withColumnRenamed("current_stock", "on_hand"))


CURRENT = "current_stock"
HISTORY = "stockout_history"
RATES = "stockout_by_segment"
ALERTS = "critical_alerts"


def _current_table(output_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(output_dir, CURRENT), SERIES_KEY, combine=latest_balances)


def _counts_table(output_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(output_dir, "series_counts"), SERIES_KEY, combine=zero_runs.summed_counts)


def _groups_table(output_dir: str) -> KeyedTable:
    return KeyedTable(os.path.join(output_dir, GROUPS), [*SERIES_KEY, "period"], combine=zero_runs.combined)


class StockStateSink:
    """``foreachBatch`` sink: brings the series that a batch touched up to date below ``output_dir``.

    It keeps what each batch adds to the histories, or to the counts that the rates per segment need. For ``stockout_history``
    it also keeps one summary row per series, made from the histories of the touched series; for ``critical_alerts``, the
    histories of critical series are enough. Series without new rows are not written again. The
    current segments, a small table, are saved with every batch; :func:`read_result` joins them, so a
    reclassified item shows its new segment whether or not it has new rows.

    With ``critical_alerts`` it also logs the alerts that no earlier batch has
    logged to ``alert_log/batch_id=<n>/attempt=<token>``; a replayed batch logs
    a second attempt, and :func:`alert_log` keeps one attempt per batch. So
    each alert is reported once, even if late rows withdraw and restore it.
    """

    def __init__(self, output_dir: str, tables: list[str], segments: Callable[[], DataFrame] | None = None):
        self.output_dir = output_dir
        self.segments = segments
        self._segments = VersionedTable(self.path("segments"))
        self._current = _current_table(output_dir) if CURRENT in tables else None
        self._counts = _counts_table(output_dir) if RATES in tables else None
        self._groups = _groups_table(output_dir) if {HISTORY, ALERTS} & set(tables) else None
        self._series = KeyedTable(self.path("series"), SERIES_KEY) if HISTORY in tables else None
        self._alerts = ALERTS in tables

    def path(self, name: str) -> str:
        return os.path.join(self.output_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """``batch`` holds the stock rows that arrived; with ``copies``, each stands for so many."""
        spark = batch.sparkSession
        if self._current:
            self._current.write(series.current_stock(batch), batch_id)
        if not self._counts and not self._groups:
            return
        if self.segments is not None:
            self._segments.write(latest_segment(self.segments()), batch_id)
        if self._counts:
            self._counts.write(zero_runs.series_counts(batch), batch_id)
        if self._groups:
            added = self._groups.write(zero_runs.period_levels(batch), batch_id)
        if self._series:
            levels = self._groups.read(spark, added.select(*SERIES_KEY).distinct())
            self._series.write(zero_runs.zero_history(levels), batch_id)
        if self._alerts:
            self._log_new_alerts(spark, read_result(spark, self.output_dir, ALERTS), batch_id)

    def _log_new_alerts(self, spark: SparkSession, alerts: DataFrame, batch_id: int) -> None:
        log = os.path.join(self.path("alert_log"), f"batch_id={batch_id}", f"attempt=a{uuid.uuid4().hex[:12]}")
        new = alerts
        fs, root = _fs(spark, self.path("alert_log"))
        if fs.exists(root):
            logged = alert_log(spark, self.output_dir).where(F.col("batch_id") < batch_id)
            new = alerts.join(logged, [*SERIES_KEY, "stock_date"], "left_anti")
        write_table(new, log)


def run_stock_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                     tables: list[str], segments: Callable[[], DataFrame] | None = None,
                     max_files_per_trigger: int | None = 1) -> None:
    """Process every stock file available in ``source_dir`` and stop.

    Runs with an available-now trigger, batch by batch; run it again with the
    same ``checkpoint`` and it continues with the files that arrived since.
    """
    q = (
        stock_stream(spark, source_dir, max_files_per_trigger).writeStream
        .foreachBatch(StockStateSink(output_dir, tables, segments))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """A result table as it stands after the last complete batch."""
    if name == CURRENT:
        return _current_table(output_dir).read(spark)
    segments = read_latest(spark, os.path.join(output_dir, "segments"))
    if name == ALERTS:
        critical = segments.where(F.col("segment") == DEFAULT_POLICY.critical_segment).select(*SERIES_KEY).dropna()
        starts = zero_runs.start_dates(_groups_table(output_dir).read(spark, critical))
        return starts.select(*SERIES_KEY, F.explode("starts").alias("stock_date"))
    if name == RATES:
        return stockouts.stockout_by_segment_of(join_segment(_counts_table(output_dir).read(spark), segments))
    return stockouts.stockout_history_of(join_segment(KeyedTable(os.path.join(output_dir, "series"), SERIES_KEY).read(spark), segments))


def alert_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every alert emitted so far, with the batch that emitted it; of a batch
    logged more than once (a replay), one attempt is kept."""
    logs = spark.read.parquet(os.path.join(output_dir, "alert_log"))
    first = logs.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return logs.join(first, ["batch_id", "attempt"], "left_semi").drop("attempt")
