"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products of an anchor with every row. Anchors and rows meet in tiles,
which Strassen's recursion multiplies. What an anchor keeps of a tile, its best positives or the rows
in the window below a positive, is a short sorted list; such lists merge, first within a task, then
across tasks, so scores are never stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.query_blocks import in_blocks
from shelfwatch.session import checkpoint_dir

ANCHORS = 1 << 14  # that every task holds at once
TILE = (256, 2048)  # anchors and rows
LEAF = 16  # smallest side of a product that is still split
NONE = -(1 << 62)  # the score of an empty place


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, by seven products of their halves; odd sides get a row or column of zeros.

    Sums may wrap around at 64 bits on the way; the result is exact wherever it fits into 64 bits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) if any(side % 2 for side in x.shape) else x for x in (a, b))
    m2, k2, n2 = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m2, :k2], a[:m2, k2:], a[m2:, :k2], a[m2:, k2:]
    b11, b12, b21, b22 = b[:k2, :n2], b[:k2, n2:], b[k2:, :n2], b[k2:, n2:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Best:
    """The first ``k`` rows of each of many lists, highest score first, then smallest id."""

    def __init__(self, lists: int, k: int):
        self.scores = np.full((lists, k), NONE, np.int64)
        self.ids = np.zeros((lists, k), np.int64)

    def merge(self, lists: slice | np.ndarray, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Take in the rows that fit; each line of ``scores`` and ``ids`` is sorted already."""
        k = self.scores.shape[1]
        place = np.cumsum(fits, axis=1)
        line, column = np.nonzero(fits & (place <= k))
        new_scores, new_ids = np.full((len(scores), k), NONE, np.int64), np.zeros((len(scores), k), np.int64)
        at = line, place[line, column] - 1
        new_scores[at], new_ids[at] = scores[line, column], ids[line, column]
        both_ids = np.hstack([self.ids[lists], new_ids])
        both = np.hstack([self.scores[lists], new_scores])
        order = np.argsort(both_ids, axis=1, kind="stable")
        order = np.take_along_axis(order, np.argsort(-np.take_along_axis(both, order, 1), axis=1, kind="stable"), 1)[:, :k]
        self.scores[lists], self.ids[lists] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list, score and id of every row that is held."""
        line, column = np.nonzero(self.scores != NONE)
        return line, self.scores[line, column], self.ids[line, column]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, filled up with zeros or cut to ``width``."""
    lengths, values = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), np.int64)
    line = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[line[column < width], column[column < width]] = values[column < width]
    return out


def scored_tiles(batches, anchors: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """``(anchors, their scores, ids, labels)`` of each tile, each anchor's rows highest score first, then smallest id."""
    for batch in batches:
        for part in (batch.slice(i, TILE[1]) for i in range(0, batch.num_rows, TILE[1])):
            ids, labels = (part.column(i).to_numpy() for i in (0, 1))
            by_id = np.argsort(ids, kind="stable")
            ids, labels, rows = ids[by_id], labels[by_id], matrix(part.column(2), anchors.shape[1])[by_id].T
            for few in (slice(i, i + TILE[0]) for i in range(0, len(anchors), TILE[0])):
                scores = strassen(anchors[few], rows)
                order = np.argsort(-scores, axis=1, kind="stable")
                yield few, np.take_along_axis(scores, order, 1), ids[order], labels[order]


def integer_rows(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with each component times ``scale``, rounded down. Rows without an id, a label or a vector,
    or with a component that is null or not finite, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def mine(rows: DataFrame, anchors: DataFrame, k: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables are as :func:`integer_rows` makes them. An anchor's positives are the ``k`` best other rows of its
    label. For each, its hard negatives are the ``k`` best rows of another label that score between
    ``low`` and ``high`` percent of the positive. Higher scores come first, then smaller ids; a positive of negative
    score has no such window. Shorter vectors count as filled up with zeros. Repeated rows count each,
    except as anchors. Scores must stay below 2 ** 55.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    best_first = lambda *key: Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    found = None
    for block in in_blocks(anchors, "vec_id", ANCHORS):
        block = block.sort_values(["vec_id", "label"]).drop_duplicates("vec_id")
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        data = matrix(pa.array(block["vector"], pa.list_(pa.int64())), block["vector"].map(len).max())
        held = spark.sparkContext.broadcast((ids, labels, data))

        def positives(batches, held=held):
            ids, labels, data = held.value
            best = Best(len(ids), k)
            for few, scores, others, their in scored_tiles(batches, data):
                best.merge(few, scores, others, (their == labels[few, None]) & (others != ids[few, None]))
            line, score, other = best.rows()
            yield pa.RecordBatch.from_arrays([pa.array(line), pa.array(score), pa.array(other)], names=["anchor", "score", "vec_id"])

        top = rows.mapInArrow(positives, "anchor long, score long, vec_id long")
        pairs = top.withColumn("place", F.row_number().over(best_first("anchor"))).where(F.col("place") <= k).toPandas().sort_values(["anchor", "place"])
        limits = spark.sparkContext.broadcast(tuple(pairs[c].to_numpy(np.int64) for c in ("anchor", "score", "vec_id")))

        def negatives(batches, held=held, limits=limits):
            ids, labels, data = held.value
            anchor, limit, positive = limits.value
            best = Best(len(anchor), k)
            for few, scores, others, their in scored_tiles(batches, data):
                pair = np.arange(*np.searchsorted(anchor, (few.start, few.stop)))  # the positives of these anchors
                line, most = anchor[pair] - few.start, limit[pair, None]
                score = scores[line]
                fits = (their[line] != labels[anchor[pair], None]) & (score * 100 <= most * high) & (score * 100 >= most * low)
                best.merge(pair, score, others[line], fits)
            line, score, other = best.rows()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[anchor[line]], positive[line], limit[line], score, other)],
                                             names=["anchor_id", "positive_id", "positive_score", "score", "vec_id"])

        near = rows.mapInArrow(negatives, "anchor_id long, positive_id long, positive_score long, score long, vec_id long")
        ranked = near.withColumn("rank", F.row_number().over(best_first("anchor_id", "positive_id"))).where(F.col("rank") <= k).checkpoint()
        held.destroy()
        limits.destroy()
        found = ranked if found is None else found.union(ranked)
    if found is None:
        found = spark.createDataFrame([], "anchor_id long, positive_id long, positive_score long, score long, vec_id long, rank int")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
