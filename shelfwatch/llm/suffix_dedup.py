"""Remove long repeated byte strings by naming suffixes with a difference cover.

Suffixes that may repeat are named in the manner of difference-cover suffix
sorting. Two of every three positions are sampled. Sampled triples of bytes get
names, triples of these names get names again, and so on until a name spans most
of the length in question. The remaining third of the suffixes gets its label
from one byte and the name of the sampled suffix behind it. Equal labels are then
brought together; all but the first of equal ones are repeats. The suffixes are
never put in the order of their text, which finding repeats does not need.

Two things make this fit for large corpora. Names are 64-bit fingerprints in
place of dense ranks, so naming needs no sort of its own, and positions are
counted from the gram that wins within a window (see ``repeats``), which equal
windows share, so a third's suffixes only ever meet their own kind. And a first
pass sets aside stretches of text that occur once or that are copies in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from shelfwatch.llm.repeats import BYTE_CODES, U, Hashes, covered, mix, repeated_windows, winners

SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def name_triples(names: np.ndarray, step: int) -> np.ndarray:
    """Names of three names each, ``step`` apart."""
    n = max(0, len(names) - 2 * step)
    return mix(mix(mix(names[:n]) + names[step:step + n]) + names[2 * step:2 * step + n])


def suffix_labels(codes: np.ndarray, at: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """A label of the ``length``-byte prefix of the suffixes that start at ``at``.

    ``place`` counts each of them from a point that equal prefixes share; its
    remainder by three says whether the suffix is sampled.
    """
    names, span = name_triples(codes, 1), 3
    while span * 3 <= length - 1:  # triples of names; steps of a multiple of three lead from sample to sample
        names, span = name_triples(names, span), span * 3
    rest = place % 3 == 0  # not sampled: its first byte, then the sampled suffix behind it
    label = np.where(rest, mix(codes[at]), U(0))
    for which, first in ((np.flatnonzero(rest), 1), (np.flatnonzero(~rest), 0)):
        own, head, left = label[which], at[which] + first, length - first
        last = (left - span) // 3 * 3
        for step in (*range(0, last, span), last):
            own = mix(own + names[head + step])
        for step in range(last + span, left):
            own = mix(own + codes[head + step])
        label[which] = own
    return label


def remove_repeats(docs: DataFrame, length: int = 100, gram: int = 48) -> DataFrame:
    """Per document: its size in bytes, the bytes in strings of ``length`` bytes that
    start earlier in the corpus, the runs these form, and the SHA-256 of the rest.

    Earlier is a smaller ``doc_id``, or the same document and an earlier start.
    Texts shorter than ``length`` lose nothing; null texts are empty. Rows without
    an id are left out; of rows that share an id, the smallest text counts.
    """

    def codes(data):
        return BYTE_CODES[data]

    def labels(sequence, at):
        won = winners(Hashes(sequence).every(gram), length - gram + 1)
        return suffix_labels(sequence, at, won[at] - at, length)

    def finish(doc, data, start, n):
        gone = covered(len(data), start, start + n + length - 1)
        return {"doc_id": doc, "n_bytes": len(data), "n_removed": int(gone.sum()),
                "n_spans": int((np.diff(gone, prepend=False) & gone).sum()),
                "kept_sha256": hashlib.sha256(data[~gone].tobytes()).hexdigest()}

    return repeated_windows(docs, length, gram, codes, labels, finish, SCHEMA)
