"""Score texts by a subword model that counts every way to cut a word into pieces.

The pieces come from the vocabulary of an existing tokenizer. Their probabilities
start from its scores and are fitted to the corpus by expectation maximisation. A
word's marginal probability is the sum over all its segmentations, by a forward
recursion in log space. A word of the training texts is also an arc of its own through
the lattice: the more often new words turned up in training, the more weight the
pieces have against such arcs. A text's probability is the product over its words and
one end.

Everything is done once per distinct word, not once per occurrence. A word that
makes up more than one in ``FREQUENT`` of all tokens is known to every task (there
are at most ``FREQUENT`` of them), so only rarer words are joined to the texts.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.repeats import BASE, BYTE_CODES, U, mix
from shelfwatch.session import checkpoint_dir

FREQUENT = 1 << 17
HELD = 200_000  # distinct words that a task counts before it passes them on
ROWS = 100_000  # that a task passes on at once
ROUNDS = 3
CELL_BITS = 18
WORDS = 200_000  # whose lattices a task walks at once
LONG = 64  # bytes of a word from which on it is walked on its own
STEP = 1 << 18  # bytes of a long word whose arcs are found at once
LEAST = -1e6  # log10 probability of an end if no text was there to learn from
START = b" "  # stands before each word, as in the vocabulary's pieces
END = b""  # the token that ends a text
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(text: str | None) -> list[bytes]:
    """A text's words, A-Z in lower case; space and the controls 9 to 13 separate them."""
    return (text or "").encode().translate(LOWER).split()


@dataclass(frozen=True)
class Pieces:
    """Byte strings with log probabilities, found by hash."""

    table: tuple[np.ndarray, ...]
    hashes: np.ndarray
    logs: np.ndarray
    longest: int

    @staticmethod
    def hashed(texts: list[bytes]) -> np.ndarray:
        out = np.zeros(len(texts), U)
        for i, t in enumerate(texts):
            h = 0
            for b in t:
                h = (h * BASE + int(BYTE_CODES[b])) % (1 << 64)
            out[i] = h
        return mix(out)

    @classmethod
    def read(cls, path: str) -> Pieces:
        """The pieces of a vocabulary file, and every single byte. Its scores fall with rank,
        so a piece of rank r starts out with a share like 1 / r."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = {bytes([b]): None for b in range(256)}
        for i in sorted(range(model.vocab_size()), key=lambda i: -model.get_score(i)):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                texts[model.id_to_piece(i).replace("▁", " ").encode().translate(LOWER)] = None
        hashes = cls.hashed(list(texts))
        shares = 1 / (np.arange(len(texts)) + 10.0)
        # Tables from a hash's upper bits to a piece; each takes the pieces whose cell was taken in the one before.
        tables, rest = [], np.arange(len(texts))
        while len(rest):
            table = np.full(1 << CELL_BITS, -1, np.int32)
            table[hashes[rest] >> U(64 - CELL_BITS)] = rest
            rest = rest[table[hashes[rest] >> U(64 - CELL_BITS)] != rest]
            tables.append(table)
        return cls(tuple(tables), hashes, np.log(shares / shares.sum()), max(map(len, texts)))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and of which piece."""
        cell = (hashes >> U(64 - CELL_BITS)).astype(np.int64)
        at, where, piece = np.flatnonzero(self.table[0][cell] >= 0), [], []
        for table in self.table:  # a cell that the first table lacks is in none
            found = table[cell[at]]
            same = (self.hashes[found] == hashes[at]) & (found >= 0)
            where.append(at[same])
            piece.append(found[same])
            at = at[~same]
        return np.concatenate(where), np.concatenate(piece)


def batches_of_words(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their bytes as a matrix with the start in front; words from ``LONG`` bytes on are left out."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths[lengths < LONG]):
        where = np.flatnonzero(lengths == n)
        for part in np.array_split(where, 1 + len(where) * int(n) // 500_000):
            yield part, np.frombuffer(b"".join(START + words[i] for i in part), np.uint8).reshape(len(part), n + 1)


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Larger batches: the lattices of many words of one length cost little more than those of a few."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= WORDS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def lattice(data: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """The log probability of all ways to reach each place in words of one length, and the arcs
    ``(from, to, words that have it, pieces)`` of the lattice."""
    n = data.shape[1]
    ways = np.full((n + 1, len(data)), -np.inf)
    ways[0] = 0
    arcs = []
    sums: dict[int, np.ndarray] = {}
    for end in range(1, n + 1):
        code = BYTE_CODES[data[:, end - 1]]
        sums[end - 1] = np.zeros(len(data), U)
        for begin in range(max(0, end - pieces.longest), end):
            sums[begin] = sums[begin] * U(BASE) + code  # the hash of the bytes from begin to end
            hit, piece = pieces.find(mix(sums[begin]))
            if len(hit):
                arcs.append((begin, end, hit, piece))
                ways[end, hit] = np.logaddexp(ways[end, hit], ways[begin, hit] + pieces.logs[piece])
        sums.pop(end - pieces.longest, None)
    return ways, arcs


def arcs_of(word: bytes, low: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(from, to, pieces)`` of the arcs of one word's lattice that lead to the ``STEP`` places after ``low``, by ``to``."""
    first = max(0, low - pieces.longest + 1)
    codes = BYTE_CODES[np.frombuffer(START + word, np.uint8)[first:low + STEP]]
    sums, found = np.zeros(len(codes) + 1, U), []
    for length in range(1, min(pieces.longest, len(codes)) + 1):
        sums = sums[:-1] * U(BASE) + codes[length - 1:]  # of every string of this length
        hit, piece = pieces.find(mix(sums))
        found.append((hit + first, hit + first + length, piece))
    begin, end, piece = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((begin, end))
    order = order[end[order] > low]
    return begin[order], end[order], piece[order]


def add_ways(ways: array, begins: np.ndarray, ends: np.ndarray, logs: np.ndarray) -> None:
    """Follow arcs one after another, each from a place whose own arcs are done."""
    for begin, end, log in zip(begins.tolist(), ends.tolist(), logs.tolist(), strict=True):
        new, old = ways[begin] + log, ways[end]
        ways[end] = max(new, old) + math.log1p(math.exp(-abs(new - old)))


def long_word(word: bytes, pieces: Pieces, counts: np.ndarray | None = None) -> float:
    """The log probability of one long word; adds its expected pieces to ``counts``. The work grows with its length."""
    steps = range(0, len(word) + 1, STEP)
    ways = array("d", [0.0]) + array("d", [-math.inf]) * (len(word) + 1)
    for low in steps:
        begin, end, piece = arcs_of(word, low, pieces)
        add_ways(ways, begin, end, pieces.logs[piece])
    if counts is not None:
        rest = array("d", [-math.inf]) * (len(word) + 1) + array("d", [0.0])
        for low in reversed(steps):
            begin, end, piece = (x[::-1] for x in arcs_of(word, low, pieces))
            add_ways(rest, end, begin, pieces.logs[piece])
            share = np.array(ways)[begin] + pieces.logs[piece] + np.array(rest)[end] - ways[-1]
            counts += np.bincount(piece, np.exp(share), len(counts))
    return ways[-1]


def log_probabilities(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """The natural log of each word's probability, over all its segmentations."""
    out = np.zeros(len(words))
    for where, data in batches_of_words(words):
        out[where] = lattice(data, pieces)[0][-1]
    for i, word in enumerate(words):
        if len(word) >= LONG:
            out[i] = long_word(word, pieces)
    return out


def expected_counts(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in the words, every segmentation taken by its share."""
    out = np.zeros(len(pieces.logs))
    for _, data in batches_of_words(words):
        ways, arcs = lattice(data, pieces)
        rest = np.full(ways.shape, -np.inf)
        rest[-1] = 0
        for begin, end, hit, piece in reversed(arcs):
            own = pieces.logs[piece] + rest[end, hit]
            rest[begin, hit] = np.logaddexp(rest[begin, hit], own)
            out += np.bincount(piece, np.exp(ways[begin, hit] + own - ways[-1, hit]), len(out))
    for word in words:
        if len(word) >= LONG:
            long_word(word, pieces, out)
    return out


def fit(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Fit the pieces' probabilities to all distinct words, which tell best how new ones will look.
    Each round brings one number per piece of the vocabulary to the driver."""
    size = len(pieces.logs)
    for _ in range(rounds):

        def expect(batches, pieces=pieces):
            total = np.zeros(size)
            for batch in gathered(batches):
                total += expected_counts(batch.column(0).to_pylist(), pieces)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        found = words.select("word").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(size, 0.01)  # a piece that was not seen stays possible
        counts[found["piece"]] += found["n"]
        pieces = replace(pieces, logs=np.log(counts / counts.sum()))
    return pieces


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n, everywhere``: how often each token is in training documents, and in all."""

    def count(batches):
        held_out, training = Counter(), Counter()

        def rows():
            for counts, share in ((held_out, 0), (training, 1)):
                n = np.fromiter(counts.values(), np.int64, len(counts))
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(n * share), pa.array(n)],
                                                 names=["word", "n", "everywhere"])
                counts.clear()

        for batch in batches:
            for text, train in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = training if train else held_out
                counts.update(tokens(text))
                counts[END] += 1
                if len(held_out) + len(training) > HELD:
                    yield from rows()
        yield from rows()

    return docs.mapInArrow(count, "word binary, n long, everywhere long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere"))


def score(docs: DataFrame, vocabulary: str, folds: int = 7, fold: int = 2) -> DataFrame:
    """Score every document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``vocabulary`` is the path of a sentencepiece model; it is read on the driver.
    Documents whose id's CRC-32 leaves ``fold`` when divided by ``folds`` are held out, all
    others train both models. ``base_score`` is a word model's, with one added to each
    count, ``score`` the subword model's; both are log10 probabilities of the whole text. A
    null text is an empty one: its end is its only token. Repeated rows are scored, and
    counted, each.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
    counted = count_words(docs.select("text", ~out)).checkpoint()
    total = counted.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("types"), F.sum("everywhere").alias("everywhere")).first()
    n, types, everywhere = total.n or 0, total.types, total.everywhere or 0
    pieces = fit(counted.where((F.col("n") > 0) & (F.col("word") != F.lit(END))), Pieces.read(vocabulary))
    ln10, unseen = np.log(10), np.log10(n + types + 1)

    def rate(batches):
        for batch in gathered(batches):
            words, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            new = np.where([w == END for w in words], -np.inf, log_probabilities(words, pieces) + np.log(max(types, 1)))
            with np.errstate(divide="ignore"):  # words that training lacks have no arc of their own
                logs = np.logaddexp(np.log(counts), new) - np.log(max(n + types, 1))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts > 0), pa.array(np.log10(counts + 1) - unseen),
                                              pa.array(np.maximum(logs / ln10, LEAST))], names=["word", "known", "base", "score"])

    rated = "word binary, known boolean, base double, score double"
    often = F.col("everywhere") * FREQUENT > everywhere
    known_words = counted.where(often).select("word", "n").mapInArrow(rate, rated).toPandas()
    common = spark.sparkContext.broadcast((dict(zip(map(bytes, known_words["word"]), range(len(known_words)), strict=True)),
                                           known_words[["known", "base", "score"]].to_numpy(np.float64)))
    parts = pa.schema([("row", pa.int64()), ("key", pa.binary()), ("k", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                       ("k_known", pa.int64()), ("k_base", pa.float64()), ("k_score", pa.float64())])

    def look_up(batches):
        """Of each document one row for all its common words, and one for each other word."""
        place, values = common.value
        documents: list[tuple] = []
        words: list[bytes] = []
        times: list[int] = []
        sizes: list[int] = []

        def packed():
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*documents, strict=True), parts, strict=True)], schema=parts)
            rows = np.repeat(np.array([d[0] for d in documents], np.int64), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(words, pa.binary()), pa.array(times, pa.int64()),
                                              *(pa.nulls(len(words), f.type) for f in list(parts)[3:])], schema=parts)
            for held in (documents, words, times, sizes):
                held.clear()

        for batch in batches:
            for row, doc, held_out, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = Counter(tokens(text))
                counts[END] += 1
                others = set(counts).difference(place)
                words.extend(others)
                times.extend(map(counts.pop, others))
                sizes.append(len(others))
                k = np.fromiter(counts.values(), np.int64, len(counts))
                known, base, total = k @ values[np.fromiter(map(place.get, counts), np.int64, len(counts))]
                documents.append((row, b"\n%d" % row, int(k.sum()), doc, held_out, int(known), base, total))  # a key that no word has
                if len(words) + len(documents) > ROWS:
                    yield from packed()
        if documents:
            yield from packed()

    looked_up = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), out, "text").mapInArrow(
        look_up, "row long, key binary, k long, doc_id long, held_out boolean, k_known long, k_base double, k_score double")
    rest = counted.where(~often).select("word", "n").mapInArrow(rate, rated)
    joined = looked_up.join(rest, F.col("key") == F.col("word"), "left")
    of_word = lambda value: F.sum(F.coalesce(F.col("k") * F.col(value), F.col(f"k_{value}")))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("k").alias("n_tokens"),
        F.sum(F.when(F.col("known"), F.col("k")).otherwise(F.col("k_known"))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), of_word("base").alias("base_score"), of_word("score").alias("score")).drop("row")
