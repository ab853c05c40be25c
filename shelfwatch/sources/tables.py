"""Readers for the three input tables, with schema checks before any row is read.

A source may be a path (Parquet by default; ``csv`` reads text files by their header), a catalog table name prefixed with
``table:``, or an existing DataFrame. Source tables that still use the names of
the delivery sheets (``codigo``, ``projeto``, ...) are renamed to ours.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.columns import finite_or_null
from shelfwatch.sources.csv_text import parsed, read_text

# Source column names of the delivery sheets and the names used here.
STOCK_SOURCE_NAMES = {"codigo": "sku", "projeto": "site", "saldo_em_estoque": "on_hand", "date": "stock_date"}
SEGMENT_SOURCE_NAMES = {"codigo": "sku", "projeto": "site", "segmentacao": "segment", "ingestion_date": "ingested_on"}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DAYS = (T.DateType, T.TimestampType, T.TimestampNTZType)


class SchemaError(ValueError):
    """An input table lacks a required column or holds it in the wrong type."""


def load(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Open a source lazily: a DataFrame, ``table:<name>`` or a path."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, str) and source.startswith("table:"):
        return spark.table(source[len("table:"):])
    return read_text(spark, source) if fmt == "csv" else spark.read.format(fmt).load(source)


def _rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    present = set(df.columns)
    for src, dst in mapping.items():
        if src in present and dst not in present:
            df = df.withColumnRenamed(src, dst)
    return df


def _require(df: DataFrame, table: str, column: str, allowed: tuple, what: str) -> T.DataType:
    fields = {f.name: f.dataType for f in df.schema.fields}
    if column not in fields:
        raise SchemaError(f"{table}: required column '{column}' is missing (found {sorted(fields)})")
    dtype = fields[column]
    if not isinstance(dtype, allowed):
        raise SchemaError(f"{table}: column '{column}' has type {dtype.simpleString()}, expected {what}")
    return dtype


def read_stock(spark: SparkSession, source, columns: Mapping[str, str] | None = None,
               clean: bool = True, fmt: str = "parquet") -> DataFrame:
    """Read daily stock snapshots as ``sku, site, on_hand, stock_date[, loaded_at]``.

    ``columns`` maps extra source names to ours. With ``clean`` (the default)
    NaN and infinite balances become NULL, as every report expects; pass
    ``clean=False`` to keep balances exactly as stored. No row is dropped.
    """
    df = _rename(load(spark, source, fmt), {**STOCK_SOURCE_NAMES, **(columns or {})})
    if fmt == "csv":
        df = parsed(df, {"on_hand": "double", "stock_date": "date"})
    _require(df, "stock", "sku", (T.StringType,), "string")
    _require(df, "stock", "site", (T.StringType,), "string")
    on_hand_type = _require(df, "stock", "on_hand", _NUMERIC, "a number")
    date_type = _require(df, "stock", "stock_date", _DAYS, "a date")
    # Columns already of the right type pass through unaliased, so plans that
    # read the table twice (a union or a self-join) stay identical and Spark
    # reuses one scan and shuffle for both.
    on_hand = F.col("on_hand") if isinstance(on_hand_type, T.DoubleType) else F.col("on_hand").cast("double")
    stock_date = F.col("stock_date") if isinstance(date_type, T.DateType) else F.col("stock_date").cast("date")
    cols = [
        F.col("sku"),
        F.col("site"),
        (finite_or_null(on_hand) if clean else on_hand).alias("on_hand"),
        stock_date if isinstance(date_type, T.DateType) else stock_date.alias("stock_date"),
    ]
    if "loaded_at" in df.columns:
        cols.append(F.col("loaded_at"))
    return df.select(*cols)


def read_segments(spark: SparkSession, source, columns: Mapping[str, str] | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Read the segment history as ``sku, site, segment, ingested_on[, comment]``.

    Text is kept exactly as stored, because reports match keys and labels by
    exact equality. A timestamp ``ingested_on`` stays a timestamp so that two
    versions of one day keep their order.
    """
    df = _rename(load(spark, source, fmt), {**SEGMENT_SOURCE_NAMES, **(columns or {})})
    if fmt == "csv":
        df = parsed(df, {"ingested_on": "date"})
    _require(df, "segments", "sku", (T.StringType,), "string")
    _require(df, "segments", "site", (T.StringType,), "string")
    _require(df, "segments", "segment", (T.StringType,), "string")
    _require(df, "segments", "ingested_on", _DAYS, "a date or timestamp")
    cols = ["sku", "site", "segment", "ingested_on"]
    if "comment" in df.columns:
        cols.append("comment")
    return df.select(*cols)


def read_landing(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Read raw delivered stock lines, all balance and date fields as text."""
    df = load(spark, source, fmt)
    for name in ("codigo", "projeto", "saldo_em_estoque", "date", "file_name"):
        _require(df, "landing", name, (T.StringType,), "string")
    _require(df, "landing", "line_id", (T.LongType, T.IntegerType), "an integer id")
    _require(df, "landing", "received_at", (T.TimestampType, T.TimestampNTZType), "a timestamp")
    cols = ["line_id", "file_name", "line_no", "codigo", "projeto", "saldo_em_estoque", "date", "received_at"]
    return df.select(*[c for c in cols if c in df.columns])
