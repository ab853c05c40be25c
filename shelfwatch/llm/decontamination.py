"""Find benchmark items that leaked into documents, edited copies included.

Edit distance over words is hard to index. A shared random walk (the embedding of
Chakraborty, Goldenberg and Koucky) turns it into Hamming distance: it writes out
the word it stands on at every step, and whether it then moves on depends on the
step and the word alone, so two walks that an edit has parted soon run in step
again. A few written words, picked at random, make a key; copies share at least
one of the keys of several walks with the wanted chance. Items of a few words are too short
for walks: their keys are the words that the allowed edits leave, in every choice, so that
each copy shares one. What shares a key is then compared exactly, by edit distance.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.repeats import U, lists, mix, word_codes
from shelfwatch.session import checkpoint_dir

PICKED = 2  # words in a key
KEYS = 30  # of each walk
MISSED = 0.22  # the chance that a copy with a fifth of its words edited shares no key of one walk; measured, for any item size
KNOWN_BITS, KEY_BITS = 20, 22  # sizes of the filters that tasks hold: fixed, however many items there are
STARTS = 50_000  # windows that a task walks over at once
BLOCK = 8  # starts of windows that are compared together
SHORTEST = 8  # words of an item that walks look up; shorter ones have keys of all their words

DROPPED = np.array([b < 128 and not chr(b).isalnum() and chr(b) not in " \t\n\v\f\r" for b in range(256)])


def codes_of(text: str | None) -> np.ndarray:
    """A code for each word, without regard to case and ASCII punctuation."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    return word_codes(data[~DROPPED[data]])[0]


def pairs_of(codes: np.ndarray) -> np.ndarray:
    """A code for each word with the next."""
    return mix(codes[:-1] + mix(codes[1:]))


def window_size(words: int) -> int:
    """The size of the windows that an item of so many words is looked up by: its own if it is short, else the next
    lower of sizes a quarter apart."""
    if words < SHORTEST:
        return words
    size = SHORTEST
    while size * 5 // 4 <= words:
        size = size * 5 // 4
    return size


def keys(codes: np.ndarray, starts: np.ndarray, size: int, walks: int) -> np.ndarray:
    """``KEYS`` keys from each of several random walks over the window at each start."""
    codes = np.concatenate([codes, np.zeros(2 * size, U)])
    steps = 2 * size - size // 4  # a walk moves on at every second step
    picks = np.random.default_rng(size).integers(0, steps, (walks, KEYS, PICKED))
    turn = mix(np.arange(1, steps * walks + 1, dtype=U) * U(size)).reshape(walks, steps) | U(1)
    out = np.repeat(mix(np.arange(walks * KEYS, dtype=U) + U(size << 20))[:, None], len(starts), 1)
    for walk in range(walks):
        at = starts.copy()
        for step in range(steps):
            word = codes[at]
            for key in np.flatnonzero((picks[walk] == step).any(1)) + walk * KEYS:
                out[key] = mix(out[key] + mix(word + U(step)))
            at += (mix(word * turn[walk, step]) >> U(63)).astype(np.int64)
    return out.T


def short_keys(codes: np.ndarray, starts: np.ndarray, size: int, slack: int) -> np.ndarray:
    """A key for each choice of all but ``slack`` words, in order, of the window at each start.

    A copy with at most ``slack`` edits has that many words of the item left within ``size`` words.
    """
    codes = np.concatenate([codes, np.zeros(size, U)])
    out = []
    for chosen in combinations(range(size), size - slack):
        key = np.full(len(starts), mix(np.array([size], U))[0])
        for i in chosen:
            key = mix(key + mix(codes[starts + i]))
        out.append(key)
    return np.stack(out, 1)


def edits(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """For each item and text, the least edits, in words, that turn the item into some part of the text.

    All are compared at once. Shorter texts are filled up with words that match nothing,
    which never lowers the result.
    """
    lengths = np.array([len(x) for x in items])
    text = np.zeros((len(texts), max(map(len, texts), default=0)), np.int64)
    for row, x in zip(text, texts, strict=True):
        row[:len(x)] = x
    item = np.zeros((len(items), lengths.max(initial=0)), np.int64)
    for row, x in zip(item, items, strict=True):
        row[:len(x)] = x
    place = np.arange(text.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(texts), len(place)), np.int32)
    out = np.zeros(len(items), np.int64)
    for i in range(item.shape[1]):
        best = row + 1
        np.minimum(best[:, 1:], row[:, :-1] + (text != item[:, i:i + 1]), out=best[:, 1:])
        row = np.minimum.accumulate(best - place, axis=1) + place
        done = lengths == i + 1
        out[done] = row[done].min(axis=1)
    return out


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.98) -> DataFrame:
    """``doc_id, item_id, n_words, n_edits`` for every item that a document holds.

    A document holds an item if some part of it differs from the item in at most
    ``1 - similarity`` of the item's words. ``recall`` is the chance to find a copy at that
    limit; unedited copies, and all copies of items of fewer than ``SHORTEST`` words, are always
    found. An item of one word is in every document with that word. Texts without words and rows
    without an id are left out. Repeated rows add nothing.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    walks = math.ceil(math.log(1 - recall) / math.log(MISSED))
    listed = pa.schema([("item_id", pa.int64()), ("size", pa.int32()), ("keys", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())),
                        ("pairs", pa.list_(pa.int64()))])

    def allowed(words: int) -> int:
        return int((1 - similarity) * words + 1e-9)

    def keys_of(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        return short_keys(codes, starts, size, allowed(size)) if size < SHORTEST else keys(codes, starts, size, walks)

    def look_up(batches):
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes = codes_of(text)
                if len(codes):
                    size = window_size(len(codes))
                    found = keys_of(codes, np.zeros(1, np.int64), size)[0]
                    rows.append((item, size, found.view(np.int64), codes.view(np.int64), pairs_of(codes).view(np.int64)))
            yield _rows(listed, rows)

    known = (items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
             .mapInArrow(look_up, "item_id long, size int, keys array<long>, words array<long>, pairs array<long>").checkpoint())

    def filled(column: str, bits: int) -> np.ndarray:
        """Which values of a hash's upper bits occur; at most ``2 ** bits`` come to the driver."""
        cells = F.explode(F.transform(column, lambda x: F.shiftrightunsigned(x, 64 - bits)))
        out = np.zeros(1 << bits, bool)
        out[known.select(cells.alias("cell")).distinct().toPandas()["cell"].to_numpy(np.int64)] = True
        return out

    pairs_filter, keys_filter = filled("pairs", KNOWN_BITS), filled("keys", KEY_BITS)
    # An item has less than 5/4 of its window's words and one more; all its edits may lie in the window.
    sizes = [(r.size, r.longest) for r in known.groupBy("size").agg(F.max(F.size("words")).alias("longest")).collect()]
    spots = pa.schema([("doc_id", pa.int64()), ("block", pa.int64()), ("keys", pa.list_(pa.int64())), ("words", pa.list_(pa.int64()))])

    def search(batches):
        """Look up the windows of all texts of a batch in one go, as one sequence with gaps that match nothing."""
        gap = np.zeros(2 * max((size for size, _ in sizes), default=1) + BLOCK, U)
        for batch in batches:
            rows: list[tuple] = []
            texts = [codes_of(t) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(t) + len(gap) for t in texts])
            codes = np.concatenate([gap[:0], *(x for t in texts for x in (t, gap))])
            familiar = np.append(0, np.cumsum(pairs_filter[pairs_of(codes) >> U(64 - KNOWN_BITS)] & (codes[1:] != 0)))
            for size, longest in sizes:
                slack = allowed(longest)
                # Each edit spoils two pairs of neighbours at most, so a copy has at least these left.
                left = familiar[size - 1:] - familiar[:len(familiar) - size + 1]
                likely = np.flatnonzero((left >= size - 1 - 2 * slack) & (codes[:len(left)] != 0))
                for starts in np.array_split(likely, 1 + len(likely) // STARTS):
                    found = keys_of(codes, starts, size)
                    at, repeat = np.nonzero(keys_filter[found >> U(64 - KEY_BITS)])
                    if size < SHORTEST and not slack:  # all copies are alike: one of each key in a text will do
                        doc = np.searchsorted(ends, starts[at], "right").astype(U)
                        one = np.sort(np.unique(mix(found[at, repeat] + mix(doc)), return_index=True)[1])
                        at, repeat = at[one], repeat[one]
                    block = starts[at] // BLOCK
                    for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(block)) + 1) if len(at) else ():
                        first = block[own[0]] * BLOCK
                        doc = np.searchsorted(ends, starts[at[own[0]]], "right")
                        begin, end = ends[doc] - len(gap) - len(texts[doc]), ends[doc] - len(gap)
                        part = codes[max(begin, first - slack):min(end, first + BLOCK + longest + slack)]
                        rows.append((batch.column(0)[doc].as_py(), first - begin, np.unique(found[at[own], repeat[own]]).view(np.int64),
                                     part.view(np.int64)))
            yield _rows(spots, rows)

    near = (docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(search, "doc_id long, block long, keys array<long>, words array<long>"))
    near = near.select("doc_id", "block", F.col("words").alias("part"), F.explode("keys").alias("key"))
    wanted = known.select("item_id", "words", F.explode("keys").alias("key_"))
    pairs = near.join(wanted, F.col("key") == F.col("key_")).groupBy("doc_id", "block", "item_id").agg(
        F.any_value("part").alias("part"), F.any_value("words").alias("words"))
    leaks = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_words", pa.int32()), ("n_edits", pa.int32())])

    def compare(batches):
        for batch in batches:
            for few in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                parts, words = (list(lists(few.column(i))) for i in (2, 3))
                n_words, n_edits = np.array([len(w) for w in words]), edits(words, parts)
                near = pa.array(n_edits <= (1 - similarity) * n_words + 1e-9)
                yield pa.RecordBatch.from_arrays([few.column(0), few.column(1), pa.array(n_words, pa.int32()),
                                                  pa.array(n_edits, pa.int32())], schema=leaks).filter(near)

    found = pairs.select("doc_id", "item_id", "part", "words").mapInArrow(compare, "doc_id long, item_id long, n_words int, n_edits int")
    return found.groupBy("doc_id", "item_id").agg(F.first("n_words").alias("n_words"), F.min("n_edits").alias("n_edits"))


def remove_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.98, evidence: int = 5) -> DataFrame:
    """The documents that hold no benchmark item. Rows without an id or a text stay.

    An item must agree with a document in ``evidence`` words to remove it: an item such as "Yes" is in many
    documents that never saw the benchmark.
    """
    found = find_leaks(docs, items, similarity, recall)
    leaky = found.where(F.col("n_words") - F.col("n_edits") >= evidence).select("doc_id").distinct()
    return docs.join(leaky, "doc_id", "left_anti").select(docs.columns)
