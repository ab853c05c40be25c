"""Repeat removal against plain versions that look at every window."""

import hashlib
import random
import re

import pytest

from shelfwatch.llm import repeats, substring_dedup, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Invented texts with copies, near copies, shared passages, periodic and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=45))
    texts = [None, "", "  \n", "x", "a" * 700, "ab" * 300, "a b " * 60, passage, passage]
    for i in range(60):
        text = rng.choices(words, k=rng.randint(1, 150))
        if i % 3 == 0:
            text[len(text) // 2:len(text) // 2] = [passage]
        texts.append((" " if i % 7 else "\n\t").join(text))
    for i in range(25):  # near copies
        text = texts[20 + i % 8].split(" ")
        text[rng.randrange(len(text))] = "new%d" % i
        texts.append(" ".join(text))
    return texts


def brute(sequences, length):
    """For each sequence, which elements lie in a window that started earlier."""
    seen, out = set(), []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            window = tuple(s[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        out.append(gone)
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 30, t) for i, t in enumerate(made_up_texts())]
    random.Random(1).shuffle(rows)
    rows += [(None, "no id " * 40), rows[3]]  # a row without an id, and a repeated row
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(params=[1 << 19, 50])
def rows_at_once(request, monkeypatch):
    """With few rows at once, repeats are settled across tasks, not within."""
    monkeypatch.setattr(repeats, "ROWS", request.param)


def runs(gone):
    return sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_repeated_strings_match_plain_search(docs, rows_at_once):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs.repartition(7)).collect()}
    texts = {i * 3 - 30: (t or "").encode() for i, t in enumerate(made_up_texts())}
    assert got.keys() == texts.keys()
    for (doc, data), gone in zip(texts.items(), brute(texts.values(), 100), strict=True):
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans, got[doc].kept_sha256) == (
            len(data), sum(gone), runs(gone), hashlib.sha256(kept).hexdigest()), doc


def test_repeated_passages_match_plain_search(docs, rows_at_once):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs.repartition(7)).collect()}
    texts = {i * 3 - 30: WORD.findall(t or "") for i, t in enumerate(made_up_texts())}
    assert got.keys() == texts.keys()
    for (doc, words), gone in zip(texts.items(), brute(texts.values(), 20), strict=True):
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].n_spans, got[doc].kept_sha256) == (
            len(words), sum(gone), runs(gone), hashlib.sha256(kept.encode()).hexdigest()), doc


@pytest.mark.parametrize("length", [30, 100, 163, 250])
def test_labels_span_the_whole_length(length):
    import numpy as np
    codes = np.random.default_rng(0).integers(0, 1 << 63, length + 5, dtype=np.uint64)
    for place in (3, 4, 5):  # not sampled, and sampled
        label = lambda x: suffix_dedup.suffix_labels(x, np.array([2]), np.array([place]), length)[0]
        for i in range(length + 5):
            other = codes.copy()
            other[i] ^= np.uint64(1)
            assert (label(other) != label(codes)) == (2 <= i < length + 2)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, ranges int, gram int")
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0


def test_blocks_of_long_texts_agree(monkeypatch):
    import numpy as np
    grams = np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64)
    whole = repeats.winners(grams, 40)
    monkeypatch.setattr(repeats, "BLOCK", 300)
    assert (repeats.winners(grams, 40) == whole).all()
