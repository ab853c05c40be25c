"""A set of queries, cut into blocks that are small enough to hand to every task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(queries: DataFrame, key: str, rows: int) -> Iterator[pd.DataFrame]:
    """The rows of ``queries`` in blocks of about ``rows``, dealt by a hash of ``key``.

    Only one block is on the driver at a time, so its memory doesn't depend on how many queries there are.
    """
    blocks = -(-queries.count() // rows)
    for block in range(blocks):
        yield queries.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toPandas()
