"""Telling rows that have a key of a given set from those that surely have not, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def split_by_marks(rows: DataFrame, row_hash: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose hash may be among ``hashes`` (one column), and all others.

    Each hash sets one of ``BITS`` marks, which every task gets: 24 MB at most, however many there are. Rows of other keys can share
    a mark, so the first part needs an exact check. It is small as long as the keys are few against ``BITS``.
    """
    place = lambda h: F.pmod(h, F.lit(BITS))
    word, bit = (lambda h: F.floor(place(h) / 64)), (lambda h: place(h).bitwiseAND(63).cast("int"))
    one = F.col(hashes.columns[0])
    marks = hashes.groupBy(word(one).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(one))).alias("_marks"))
    marked = rows.join(F.broadcast(marks), word(row_hash) == F.col("_word"), "left")
    found = F.coalesce(F.getbit("_marks", bit(row_hash)) == 1, F.lit(False))
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)
