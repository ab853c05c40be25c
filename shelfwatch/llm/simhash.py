"""Near duplicates by SimHash fingerprints, compared around the words of a covering code.

A fingerprint's 64 bits are cut into so many parts that two fingerprints within
the distance differ by at most one bit in some part. For each part, a covering
code supplies anchors: every value lies within one bit of an anchor. A
fingerprint lives at its nearest anchor and visits all anchors within the
covering radius plus the one bit that may differ. Any two linked fingerprints so
meet at an anchor, where their full distance is checked.

Anchors of a large corpus have many fingerprints each. There, fingerprints that meet must also agree in some
slices of their bits: as many slices as agree at least, however the differing bits fall, are tried in every choice. This costs
copies of each fingerprint and saves comparisons, so the number of slices follows from the
number of fingerprints. Every linked pair meets at any number.

Equal fingerprints are one class from the start, so copies are never paired.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import components
from shelfwatch.llm.repeats import U, mix
from shelfwatch.session import checkpoint_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z only
SPREAD = 2000  # fingerprints that a task copies to their anchors at once
ANCHOR_BITS = 17  # of a part of a fingerprint tell its anchor, for the usual distance of 4
OWN_BITS = 2 / 3  # the share of a slice's bits that the anchor does not tell already
MOST_SLICES = 3
COMPARED = 20  # comparisons take as long as one copy; measured
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words, as a signed 64-bit number.

    A shorter text is one shingle; a text without words has fingerprint zero.
    """
    found = (text or "").encode().translate(LOWER).split()  # splits at space and the controls 9 to 13
    if not found:
        return 0
    data = b" ".join(found)
    ends = list(accumulate((len(w) + 1 for w in found)))
    last = ends[min(words, len(ends)) - 1:]
    starts = [0, *ends[:len(last) - 1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b - 1], 42) for a, b in zip(starts, last, strict=True)], ">u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text, words: int):
    """Column of SimHash fingerprints (long) of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


@lru_cache
def anchors_near(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For every value of ``bits`` (3, 7 or 15) bits: the word of the Hamming code within
    one bit, and all code words within two bits (padded with -1)."""
    value = np.arange(1 << bits)
    syndrome = np.zeros(1 << bits, np.int64)
    for i in range(bits):
        syndrome ^= np.where(value >> i & 1, i + 1, 0)
    home = np.where(syndrome > 0, value ^ (1 << np.maximum(syndrome, 1) - 1), value)
    near = [home]
    for i in range(1, bits + 1):  # flipping bits i and j leads to a code word if i xor j is the syndrome
        j = syndrome ^ i
        near.append(np.where((j > i) & (j <= bits) & (syndrome > 0), value ^ (1 << i - 1) ^ (1 << np.maximum(j, 1) - 1), -1))
    near = -np.sort(-np.stack(near, 1), axis=1)
    return home, near[:, :(near >= 0).sum(1).max()]


def meeting_points(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, anchor, lives there)`` for every anchor that a fingerprint lives at or visits."""
    parts = distance // 2 + 1  # then some part differs by one bit at most
    edges = [64 * i // parts for i in range(parts + 1)]
    rows = np.arange(len(prints))
    out = []
    for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        coded = next(b for b in (15, 7, 3) if b <= high - low)
        free = high - low - coded  # these bits are their own anchors
        part = (prints >> np.uint64(low) & np.uint64((1 << high - low) - 1)).astype(np.int64)
        rest = part >> coded
        home, near = (table[part & (1 << coded) - 1] for table in anchors_near(coded))
        name = lambda code, rest: ((rest << coded | code) * parts + k)
        out.append((rows, name(home, rest), np.ones(len(rows), bool)))
        row, column = np.nonzero(near >= 0)
        out.append((row, name(near[row, column], rest[row]), np.zeros(len(row), bool)))
        for bit in range(free):
            out.append((rows, name(home, rest ^ 1 << bit), np.zeros(len(rows), bool)))
    row, anchor, lives = (np.concatenate(c) for c in zip(*out, strict=True))
    return row, anchor, lives


def slices_for(count: int, distance: int) -> int:
    """In how many slices fingerprints must agree to be compared, so that copies and comparisons together take least."""
    visits = len(meeting_points(np.zeros(1, U), distance)[0])

    def work(equal: int) -> float:
        choices, bits = comb(distance + equal, equal), 64 * equal / (distance + equal)
        return visits * choices * (1 + count / 2**ANCHOR_BITS / 2**(bits * OWN_BITS) / COMPARED)

    return min(range(MOST_SLICES + 1), key=work)


def agreeing(prints: np.ndarray, distance: int, equal: int) -> np.ndarray:
    """A code for each choice of ``equal`` slices of a fingerprint's bits, out of ``distance`` more than that."""
    n = distance + equal
    edges = [64 * i // n for i in range(n + 1)]
    cut = [prints >> U(low) & U((1 << high - low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    codes = []
    for number, chosen in enumerate(combinations(range(n), equal)):
        code = np.full(len(prints), number, U)
        for i in chosen:
            code = mix(code + mix(cut[i] + U(i << 56)))
        codes.append(code)
    return np.stack(codes, 1)


def links(classes: DataFrame, distance: int, equal: int | None = None) -> DataFrame:
    """Pairs ``a, b`` of class ids whose fingerprints differ in at most ``distance`` bits.

    ``classes`` has a distinct ``fingerprint`` and an ``id`` in each row. ``equal`` is the number of slices
    in which fingerprints must agree to be compared; it changes the work, not the result.
    """
    equal = slices_for(classes.count(), distance) if equal is None else equal

    def spread(batches):
        for batch in (b.slice(i, SPREAD) for b in batches for i in range(0, b.num_rows, SPREAD)):
            prints, ids = (batch.column(i).to_numpy() for i in (0, 1))
            row, anchor, lives = meeting_points(prints.view(U), distance)
            if equal:
                codes = agreeing(prints.view(U), distance, equal)
                anchor = (mix(anchor.astype(U))[:, None] + codes[row]).ravel().view(np.int64)
                row, lives = np.repeat(row, codes.shape[1]), np.repeat(lives, codes.shape[1])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (anchor, lives, prints[row], ids[row]))),
                                             names=["anchor", "lives", "fingerprint", "id"])

    met = classes.select("fingerprint", "id").mapInArrow(spread, "anchor long, lives boolean, fingerprint long, id long")
    at_home = met.where("lives").select("anchor", F.col("fingerprint").alias("f"), F.col("id").alias("a"))
    visits = met.where("not lives").select("anchor", F.col("fingerprint").alias("g"), F.col("id").alias("b"))
    close = F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= distance
    # Spark knows the size of the fingerprints, not that of their copies, and might broadcast these.
    return at_home.hint("merge").join(visits, (at_home.anchor == visits.anchor) & (F.col("f") < F.col("g")) & close).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents link when their fingerprints differ in at most ``distance`` (0 to 30)
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to. Null and
    blank texts have fingerprint zero and link like any other. Rows without an id
    are left out; rows that share an id link by each of their texts.
    """
    if not 0 <= distance <= 30:
        raise ValueError("distance must be from 0 to 30")
    checkpoint_dir(docs.sparkSession)
    prints = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), fingerprints("text", words).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    joined = components(links(classes, distance))
    of_class = classes.join(joined, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_class, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near duplicates: that of the smallest ``doc_id``.

    Rows without an id come after all others, by fingerprint, so one of them stays only
    where its group has no id. Of rows alike in id and fingerprint, a hash of the whole row
    picks one. Rows that share an id count by their own texts.
    """
    if not 0 <= distance <= 30:
        raise ValueError("distance must be from 0 to 30")
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col("doc_id").cast("long"), fingerprints("text", words).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    joined = components(links(classes.withColumn("id", F.col("fingerprint")), distance))
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")).alias("best")
    kept = (classes.join(joined, F.col("fingerprint") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(best).select("best.doc_id", "best.fingerprint").checkpoint())

    # An id that occurs once tells its row; other rows are told by their fingerprints.
    ids = prints.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = ids.where("n > 1").select("doc_id")
    gone = ids.join(kept, "doc_id", "left_anti").select("doc_id").union(repeated)
    single = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").select(docs.columns)
    others = docs.where("doc_id is null").union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns))
    rows = others.select(F.col("doc_id").cast("long"), fingerprints("text", words).alias("fingerprint"), F.struct(*docs.columns).alias("row"))
    # Null-safe: for a plain comparison, Spark would look for null fingerprints first, in all texts.
    same = rows.doc_id.eqNullSafe(kept.doc_id) & rows.fingerprint.eqNullSafe(kept.fingerprint)
    # Not a semi join: Spark would move it, and the fingerprints with it, before the choice of rows.
    one = rows.join(kept, same).groupBy(rows.doc_id, rows.fingerprint).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return single.union(one.select("row.*"))
