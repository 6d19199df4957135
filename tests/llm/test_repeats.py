"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from feedweave.llm import repeats


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(texts, window):
    """Removed flags of every word, from all windows of all texts."""
    split = [words(t) for t in texts]
    starts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    flags = []
    for w in split:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if starts[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        flags.append(gone)
    return split, flags


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: passages of several lengths in different places, copies, and odd rows."""
    passage = [f"p{i}" for i in range(60)]

    def fill(name, n):
        return [f"{name}{i}" for i in range(n)]

    made = [
        fill("a", 20) + passage[:34] + fill("b", 20),
        fill("c", 5) + passage[:35] + fill("d", 50),
        passage + fill("e", 9),
        fill("f", 70) + passage[3:50],
        passage[20:58] + fill("g", 3) + passage[20:58],
        fill("h", 80), fill("h", 80), fill("k", 34), fill("k", 34), fill("l", 35), fill("l", 35),
        ["same"] * 300, ["same"] * 35 + fill("m", 4),
        passage[:30] + fill("n", 1) + passage[30:],
    ]
    odd = [None, "", " \n\t\x0b", "one", "  été  日本 語  ", "x" * 4000]
    return [" ".join(m) for m in made] + [" \n".join(made[2])] + odd


@pytest.mark.parametrize("window", [35, 12, 4])
def test_equals_a_count_of_all_windows(spark, texts, window):
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    split, flags = plain(texts, window)
    want = {
        i: (" ".join(w for w, gone in zip(ws, fs, strict=True) if not gone), len(ws), sum(fs))
        for i, (ws, fs) in enumerate(zip(split, flags, strict=True))
    }
    got = repeats.remove_repeats(rows, window)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got.collect()} == want


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "text string, row string, doc int")
    assert repeats.remove_repeats(empty).count() == 0
    long = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(long, None, 1), (long, None, 1), ("few words", "r", 2)], empty.schema)
    assert sorted(repeats.remove_repeats(rows).collect()) == [("", None, 1, 40, 40), ("", None, 1, 40, 40), ("few words", "r", 2, 2, 0)]


def test_pieces_of_long_texts_change_nothing():
    import numpy as np
    import pyarrow as pa

    from feedweave.llm.textbytes import text_bytes, word_hashes

    data, offsets = text_bytes(pa.array(["ab cd  efghij", "", None, "k", "lmnopqrstu", "v w" * 9]))
    whole = word_hashes(data, offsets)
    for piece in (1, 2, 3, 7):
        assert all(np.array_equal(a, b) for a, b in zip(whole, word_hashes(data, offsets, piece), strict=True))
