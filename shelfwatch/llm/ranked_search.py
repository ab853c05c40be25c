"""Rank documents for queries by their words, over an index of blocks with exact bounds.

Each task indexes its documents in shards. A term's posting list is cut into blocks of similar
documents, and each block keeps, for every term, the highest weight that any of its documents gives it.
A query's score with this summary is never below that of a document in the block, so a block is skipped only if
even its summary falls short of the documents found already. The ranking is therefore that of a full
search.

The index covers the terms that the queries hold; no other term can add to a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.query_blocks import in_blocks
from shelfwatch.session import checkpoint_dir

ITEMS = 1000  # queries that every task holds at once
DOCUMENTS = 1 << 13  # of a shard
CELLS = 1 << 23  # documents times terms of a shard
BLOCK = 64  # documents in a block, on average
SKETCH = 16  # numbers that stand for a document when blocks are formed
SEPARATED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z in lower case."""
    return (text or "").encode().translate(SEPARATED).split()


class Shard:
    """Documents with their terms' weights, and a posting list in blocks for each term."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        rng = np.random.default_rng(0)
        sketches = weights.astype(np.float32) @ rng.standard_normal((weights.shape[1], SKETCH), np.float32)
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for term in np.flatnonzero(weights.any(axis=0)):
            held = np.flatnonzero(weights[:, term])
            centres = sketches[held[::BLOCK]]
            nearest = (sketches[held] @ centres.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.lists[term] = held[order], np.append(starts, len(held)), np.maximum.reduceat(weights[held[order]], starts, axis=0)

    def search(self, terms: np.ndarray, factors: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and documents of a query, those of ``best`` included; equal scores by smaller id."""
        seen = np.zeros(len(self.ids), bool)
        scores, ids = best
        for term in terms[np.argsort(-factors, kind="stable")]:
            if term not in self.lists:
                continue
            documents, edges, summaries = self.lists[term]
            bounds = summaries[:, terms] @ factors
            blocks, some = np.argsort(-bounds, kind="stable"), 1
            while len(blocks):
                least = scores[-1] if len(scores) == k else 1
                blocks = blocks[bounds[blocks] >= least]
                rows = np.concatenate([documents[:0], *(documents[edges[b]:edges[b + 1]] for b in blocks[:some])])
                rows = rows[~seen[rows]]
                seen[rows] = True
                own = self.weights[np.ix_(rows, terms)] @ factors
                all_scores, all_ids = np.append(scores, own[own > 0]), np.append(ids, self.ids[rows[own > 0]])
                first = np.lexsort((all_ids, -all_scores))[:k]
                scores, ids = all_scores[first], all_ids[first]
                blocks, some = blocks[some:], 2 * some
        return scores, ids


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every item, equal scores by smaller ``doc_id``.

    A term's factor falls with the documents that hold it; its weight in a document grows with its
    repeats there, less so in long documents. All sums are whole numbers that doubles hold exactly. Items without an id, and documents
    without an id or a term, take no part. Rows of one ``item_id`` are one item with all their terms; repeated documents rank each.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    out = None
    for block in in_blocks(items.where("item_id is not null").select(F.col("item_id").cast("long"), "text"), "item_id", ITEMS):
        wanted: dict[int, set[bytes]] = {}
        for item, text in zip(block["item_id"], block["text"], strict=True):
            wanted.setdefault(int(item), set()).update(terms_of(text))
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
        known = spark.sparkContext.broadcast(vocabulary)

        def count(batches, known=known):
            place = known.value
            for batch in batches:
                sizes, terms, times = [], [], []
                for text in batch.column(1).to_pylist():
                    words = terms_of(text)
                    found = Counter(map(place.get, words))
                    found.pop(None, None)
                    sizes.append(len(words))
                    terms.append(list(found))
                    times.append(list(found.values()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                                  pa.array(times, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "times"])

        counted = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
            count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0").checkpoint()
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        factors = np.zeros(len(vocabulary))
        factors[holding["term"]] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding["count"]]
        queries = [(item, np.array(sorted(map(vocabulary.get, terms)), np.int64)) for item, terms in wanted.items() if terms]
        asked = spark.sparkContext.broadcast((factors, queries))

        def find(batches: Iterable[pa.RecordBatch], asked=asked, n_docs=n_docs, n_terms=n_terms):
            factors, queries = asked.value
            best = {item: (np.zeros(0), np.zeros(0, np.int64)) for item, _ in queries}
            size = min(DOCUMENTS, 1 + CELLS // max(len(factors), 1))
            for batch in batches:
                for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                    ids, n = (part.column(i).to_numpy() for i in (0, 1))
                    lengths = part.column(2).value_lengths().to_numpy()
                    rows = np.repeat(np.arange(len(ids)), lengths)
                    terms, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                    long = 50 + 50 * n * n_docs // n_terms
                    weights = np.zeros((len(ids), len(factors)), np.int32)
                    weights[rows, terms] = 1_000_000_000 * times // (1000 * times + 20 * long[rows])
                    shard = Shard(ids, weights)
                    for item, own in queries:
                        best[item] = shard.search(own, factors[own], k, best[item])
            for item, (scores, ids) in best.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores.astype(np.int64))],
                                                 names=["item_id", "doc_id", "score"])

        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = counted.where(F.size("terms") > 0).mapInArrow(find, "item_id long, doc_id long, score long").withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k).checkpoint()
        known.destroy()
        asked.destroy()
        out = ranked if out is None else out.union(ranked)
    if out is None:
        out = spark.createDataFrame([], "item_id long, doc_id long, score long, rank int")
    return out.select("item_id", "rank", "doc_id", "score")
