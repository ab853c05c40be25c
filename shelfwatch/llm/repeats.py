"""Find every fixed-length window of a sequence that also starts earlier in a corpus.

A sequence is a document's bytes or words, given as one 64-bit code per
element. "Earlier" means a smaller document id, or the same document and a
smaller start. Work is exact (up to collisions of 64-bit fingerprints), reads
every window, and never gathers a group of equal windows in one task:

1. *Stretches.* Every window holds a winning gram, the one of smallest hash.
   Runs of windows with the same winning gram form a stretch; equal windows
   have equal winning grams, so only stretches of one gram can share windows.
   This leaves about one row per ``(length - gram) / 2`` elements.
2. *Copies.* Of stretches equal in full, all but the first are repeats. Each
   task settles the stretches it holds itself, so a gram sends one row per task
   to the shuffle, however many documents hold it.
3. *Open windows.* Stretches of one gram that differ are compared window by
   window, with a label that the calling operator makes from the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLOCK = 1 << 19  # windows handled at once; longer documents are cut into overlapping blocks
ROWS = 1 << 19  # stretches that a task settles among themselves before it sends them on

FIRST, COPY, OPEN, MARK = 0, 1, 2, 3
# 48 bits of the gram's hash and 48 of the stretch's: 16 of these share a number with the gram.
NAMES = ["gram", "body", "doc_id", "place"]
ROW_SCHEMA = "gram long, body int, doc_id long, place long"
SHARED = 16


def pack(start: np.ndarray, n: np.ndarray, state: int | np.ndarray) -> np.ndarray:
    """A range of windows and its state as one number, which makes rows small to shuffle."""
    return start.astype(np.int64) << 32 | n.astype(np.int64) << 2 | state


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and state."""
    return place >> 32, (place & 0xFFFFFFFF) >> 2, place & 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=U) * U(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(size, base, U)
        p[0] = 1
        out.append(np.cumprod(p, dtype=U))
    return out[0], out[1]


class Hashes:
    """Fingerprints of any slice of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(16, int(len(codes) + 1).bit_length())
        power, self._inverse = _powers(size)
        self._sum = np.zeros(len(codes) + 1, U)
        np.cumsum(codes * power[:len(codes)], out=self._sum[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._inverse[start])

    def every(self, length: int) -> np.ndarray:
        n = len(self._sum) - length
        return mix((self._sum[length:] - self._sum[:n]) * self._inverse[:n])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words, which space and the controls 9 to 13 separate."""
    word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
    return edge[::2], edge[1::2]


def word_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One 64-bit code per word, with the words' byte starts and ends."""
    start, end = word_spans(data)
    if not len(start):
        return np.zeros(0, U), start, end
    return Hashes(BYTE_CODES[data]).of(start, end), start, end


def winners(grams: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` gram hashes, the position of the smallest (the leftmost of equals)."""
    if len(grams) - span >= BLOCK:
        return np.concatenate([at + winners(grams[at:at + BLOCK + span - 1], span)
                               for at in range(0, len(grams) - span + 1, BLOCK)])
    low = U((1 << 20) - 1)  # a position in its block; the hash keeps the upper bits
    best = (grams & ~low) | np.arange(len(grams), dtype=U)
    done = 1
    while done * 2 <= span:
        best = np.minimum(best[:-done], best[done:])
        done *= 2
    if done < span:
        best = np.minimum(best[:len(best) - (span - done)], best[span - done:])
    return (best & low).astype(np.int64)


def stretches(codes: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(gram hash, hash of the whole stretch, first window, windows)`` of one document."""
    for at in range(0, len(codes) - length + 1, BLOCK):
        part = codes[at:at + BLOCK + length - 1]
        h = Hashes(part)
        grams = h.every(gram)
        won = winners(grams, length - gram + 1)
        start = np.flatnonzero(np.diff(won, prepend=-1))
        end = np.append(start[1:], len(won))
        yield grams[won[start]], h.of(start, end - 1 + length), start + at, end - start


def _batch(gram: np.ndarray, body: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    gram, body = gram.view(U), body.view(U)
    both = gram >> U(SHARED) << U(SHARED) | body >> U(64 - SHARED)
    columns = both.view(np.int64), (body >> U(32 - SHARED)).astype(np.uint32).view(np.int32), doc, place
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=NAMES)


def _unbatch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Gram, body, document and place again, hashes without the bits that were left out."""
    both, body, doc, place = (c.to_numpy() for c in batch.columns)
    both = both.view(U)
    body = both << U(64 - SHARED) | body.view(np.uint32).astype(U) << U(32 - SHARED)
    return both >> U(SHARED) << U(SHARED), body, doc, place


def _runs(doc: np.ndarray, place: np.ndarray, state: int) -> pa.RecordBatch:
    """Adjoining ranges of a document as one row each. Their gram only spreads the rows."""
    order = np.lexsort((place, doc))
    doc, (start, n, _) = doc[order], unpack(place[order])
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])
    head = np.flatnonzero(new)
    total = np.add.reduceat(n, head) if len(head) else n
    doc = doc[head]
    return _batch(mix(doc.view(U)), np.zeros(len(head), U), doc, pack(start[head], total, state))


def settle_own(rows: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Settle what one task holds, and pass one row per gram on to the others."""
    gram, body, doc, place = (np.concatenate(c) for c in zip(*rows, strict=True))
    order = np.lexsort((place, doc, body, gram))
    gram, body, doc, place = gram[order], body[order], doc[order], place[order]
    new_gram = np.ones(len(gram), bool)
    new_gram[1:] = gram[1:] != gram[:-1]
    new_body = new_gram.copy()
    new_body[1:] |= body[1:] != body[:-1]
    group = np.cumsum(new_gram) - 1
    several = np.bincount(group[new_body]) > 1
    yield _runs(doc[~new_body], place[~new_body], COPY)
    opened = new_body & several[group]
    if opened.any():
        yield _runs(doc[opened], place[opened], OPEN)
        mark = gram[new_gram & several[group]]
        zero = np.zeros(len(mark), np.int64)
        yield _batch(mark, zero, zero, zero + MARK)
    alone = np.flatnonzero(new_body & ~several[group])
    alone = alone[np.lexsort((place[alone], doc[alone]))]  # rows of a document next to each other compress better
    yield _batch(gram[alone], body[alone], doc[alone], place[alone])


def settle_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle rows that arrive sorted by gram, body, document and place.

    Rows settled before pass through. Of the others, a further row with the same
    body is a copy, and bodies that share a gram are open. Only one batch is held,
    and the first row of the gram that the batch ends in.
    """
    last_gram = last_body = waiting = None
    for batch in batches:
        gram, body, doc, place = _unbatch(batch)
        state = place & 3
        known = (state == COPY) | (state == OPEN)
        if known.any():
            yield batch.filter(pa.array(known))
        gram, body, doc, place, state = (c[~known] for c in (gram, body, doc, place, state))
        if not len(gram):
            continue
        new_gram = np.append(gram[0] != last_gram, gram[1:] != gram[:-1])
        new_body = new_gram | np.append(body[0] != last_body, body[1:] != body[:-1])
        group = np.cumsum(new_gram)  # 0: the gram that the last batch ended in
        bodies = np.bincount(group[new_body], minlength=group[-1] + 1)
        bodies[0] += 1
        several = (bodies > 1)[group]
        keep = (state == FIRST) & (~new_body | several)
        yield _batch(gram[keep], body[keep], doc[keep], place[keep] | np.where(new_body, OPEN, COPY)[keep])
        if waiting is not None and bodies[0] > 1:
            yield _batch(*waiting)
            waiting = None
        if group[-1] > 0:
            head = np.flatnonzero(new_gram)[-1]
            alone = state[head] == FIRST and not several[head]
            waiting = tuple(c[head:head + 1] for c in (gram, body, doc, place | OPEN)) if alone else None
        last_gram, last_body = gram[-1], body[-1]


def settled(rows: DataFrame) -> DataFrame:
    """Bring the rows of each gram together and settle them over the whole corpus."""
    return (rows.repartition(F.shiftright("gram", SHARED)).sortWithinPartitions(*NAMES)
            .mapInArrow(settle_all, ROW_SCHEMA))


def ranges(rows: DataFrame) -> DataFrame:
    """One row per document with its settled ranges."""
    return rows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The lists of a column as arrays, row by row; a null is an empty one."""
    at, values = column.offsets.to_numpy(), column.values.to_numpy()
    for i, ok in enumerate(column.is_valid().to_numpy(zero_copy_only=False)):
        yield values[at[i]:at[i + 1]] if ok else values[:0]


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mark the elements that lie in any of the ranges."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    return np.cumsum(edge[:-1]) > 0


def texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Document ids and the UTF-8 bytes of their texts, without copying."""
    if not batch.num_rows:
        return
    text = batch.column(1).cast(pa.large_binary())
    data, at = text.buffers()[2], np.frombuffer(text.buffers()[1], np.int64)[text.offset:]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    for i, doc in enumerate(batch.column(0).to_pylist()):
        yield doc, data[at[i]:at[i + 1]]


def repeated_windows(docs: DataFrame, length: int, gram: int, codes: Callable, labels: Callable,
                     finish: Callable, schema: str) -> DataFrame:
    """Find all repeated windows and let ``finish`` make each document's result.

    ``codes(data)`` gives a text's sequence. ``labels(codes, at)`` labels the windows
    that start at the given places of a sequence, equal windows alike.
    ``finish(doc_id, data, start, n)`` gets the ranges of windows that start earlier
    elsewhere and returns a row.

    Rows without a document id are left out. Where an id repeats, its smallest
    text counts. A null text is an empty one.
    """
    whole = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    whole = whole.groupBy("doc_id").agg(F.min("text").alias("text"))

    def own(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in found:
            rows.append(row)
            held += len(row[0])
            if held >= ROWS:
                yield from settle_own(rows)
                rows, held = [], 0
        if held:
            yield from settle_own(rows)

    def cut(batches):
        yield from own((grams, bodies, np.full(len(start), doc), pack(start, n, FIRST))
                       for batch in batches for doc, data in texts(batch)
                       for grams, bodies, start, n in stretches(codes(data), length, gram))

    def compare(batches):
        known: list[tuple[np.ndarray, np.ndarray]] = []

        def parts():
            """The open ranges of all documents."""
            for batch in batches:
                for (doc, data), place in zip(texts(batch), lists(batch.column(2)), strict=True):
                    start, n, state = unpack(place)
                    known.append((np.full((state == COPY).sum(), doc), place[state == COPY]))
                    if (state == OPEN).any():
                        sequence = codes(data)
                        for a, k in zip(start[state == OPEN].tolist(), n[state == OPEN].tolist(), strict=True):
                            yield doc, a, k, sequence[a:a + k + length - 1]

        def labelled():
            """Label many ranges in one go, as one sequence."""
            held, size = [], 0
            for part in parts():
                held.append(part)
                size += len(part[3])
                if size > BLOCK:
                    yield label(held)
                    held, size = [], 0
            if held:
                yield label(held)

        def label(held):
            doc, start, n = (np.array(c) for c in list(zip(*held, strict=True))[:3])
            begin = np.cumsum(n + length - 1) - (n + length - 1)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found = labels(np.concatenate([h[3] for h in held]), np.repeat(begin, n) + step)
            return found, found << U(64 - SHARED), np.repeat(doc, n), pack(np.repeat(start, n) + step, np.ones(len(step)), FIRST)

        yield from own(labelled())
        if known:
            yield _runs(*(np.concatenate(c) for c in zip(*known, strict=True)), COPY)

    def end(batches):
        for batch in batches:
            found = zip(texts(batch), lists(batch.column(2)), strict=True)
            rows = [finish(doc, data, *unpack(place[place & 3 == COPY])[:2]) for (doc, data), place in found]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    kinds = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])
    candidates = ranges(settled(whole.mapInArrow(cut, ROW_SCHEMA))).hint("shuffle_hash")
    repeats = ranges(settled(whole.join(candidates, "doc_id").mapInArrow(compare, ROW_SCHEMA))).hint("shuffle_hash")
    return whole.join(repeats, "doc_id", "left").mapInArrow(end, schema)
