"""Remove passages that repeat, found by shared seeds and compared by fingerprints.

Seeds are winnowed: of the word grams in any window, the one of smallest hash.
Occurrences of a seed meet in one place. Where their surroundings differ, every
window of the threshold's length around the seed gets a fingerprint; windows with
equal ones are repeats, and overlapping ones join into maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from shelfwatch.llm.repeats import Hashes, covered, mix, repeated_windows, winners, word_codes

SCHEMA = "doc_id long, n_words long, n_removed long, n_spans long, kept_sha256 string"


def joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, keep: np.ndarray) -> bytes:
    """The kept words of a text with one space between them."""
    start, end = start[keep], end[keep]
    if not len(start):
        return b""
    out = np.append(data, np.uint8(0x20))
    out[end] = 0x20
    return out[covered(len(out), start, end + 1)][:-1].tobytes()


def remove_repeats(docs: DataFrame, length: int = 20, seed: int = 6) -> DataFrame:
    """Per document: its words, those in passages of ``length`` words or more that start
    earlier in the corpus, the maximal runs they form, and the SHA-256 of the rest.

    Earlier is a smaller ``doc_id``, or the same document and an earlier start. The
    rest is the kept words with one space between them. Texts of fewer words lose
    nothing; null texts have no words. Rows without an id are left out; of rows that
    share an id, the smallest text counts.
    """

    def codes(data):
        return word_codes(data)[0]

    def labels(sequence, at):
        """A fingerprint of each window: its seed and the words on both sides."""
        words = Hashes(sequence)
        mid = winners(words.every(seed), length - seed + 1)[at]
        left, right = words.of(at, mid), words.of(mid + seed, at + length)
        return mix(mix(words.of(mid, mid + seed) + mix(left)) + right)

    def finish(doc, data, start, n):
        _, first, last = word_codes(data)
        gone = covered(len(first), start, start + n + length - 1)
        return {"doc_id": doc, "n_words": len(first), "n_removed": int(gone.sum()),
                "n_spans": int((np.diff(gone, prepend=False) & gone).sum()),
                "kept_sha256": hashlib.sha256(joined(data, first, last, ~gone)).hexdigest()}

    return repeated_windows(docs, length, seed, codes, labels, finish, SCHEMA)
