"""The stock table stored by series, so that reports read it without a shuffle.

Every report follows the balances of one item at one site. Over the plain stock table each of them
shuffles all rows to bring a series together. Here that is done once: the table is bucketed by
``sku`` and ``site``, and Spark sees that each bucket holds whole series. All functions of
:mod:`shelfwatch.operators.series` take such a table as their stock.

Repeated rows are stored once, with their number in ``copies``. So a bucket's size depends on its series and
days alone, whatever was delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY
from shelfwatch.operators.series import GROUP_KEY, group_rows


def _save(stock: DataFrame, table: str, buckets: int, mode: str, **options: str) -> DataFrame:
    # One task writes each bucket, as one file.
    rows = group_rows(stock).select(*GROUP_KEY, "copies").repartition(buckets, *SERIES_KEY)
    rows.write.mode(mode).format("parquet").bucketBy(buckets, *SERIES_KEY).sortBy(*GROUP_KEY).saveAsTable(table, **options)
    return stock.sparkSession.table(table)


def save_by_series(stock: DataFrame, table: str, buckets: int, path: str | None = None) -> DataFrame:
    """Save ``stock`` as the new table ``table`` (``sku, site, stock_date, on_hand, copies``) and return it.

    A task reads one bucket, so ``buckets`` should give each about 256 MB. ``path`` is where the files go, by
    default the warehouse. An existing table is never replaced.
    """
    return _save(stock, table, buckets, "errorifexists", **({"path": path} if path else {}))


def add_new_days(stock: DataFrame, table: str) -> DataFrame:
    """Append the rows of ``stock`` that are later than all of ``table``, and return the table.

    Only these rows are shuffled and written. Adding the same days again changes nothing; days
    that are restated need a new table.
    """
    spark = stock.sparkSession
    latest = spark.table(table).agg(F.max("stock_date")).first()[0]
    later = stock if latest is None else stock.where(F.col("stock_date") > F.lit(latest))
    if later.isEmpty():
        return spark.table(table)
    described = {r.col_name: r.data_type for r in spark.sql(f"describe extended {table}").collect()}
    return _save(later, table, int(described["Num Buckets"]), "append")
