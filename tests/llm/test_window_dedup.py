"""Removal of repeated word windows against a brute-force version, on rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from exitwatch.llm import window_dedup

RNG = np.random.default_rng(11)
PROSE = [f"w{i}" for i in RNG.integers(0, 400, 3000)]


def joined(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


TEXTS = [None, "", " \t\n", joined(PROSE[:80]), joined(PROSE[:80]).replace(" ", "\n \t"), joined(PROSE[30:50], PROSE[900:960]),
         joined(PROSE[10:40], ["Élan", "東京"], PROSE[30:60]), "over and " * 200, "x" * 4000, joined(PROSE[500:511]),
         joined(PROSE[480:530]), joined(PROSE), joined(PROSE[100:109]), "a b", "a b"]


def without_repeats(texts: list[str | None], window: int) -> list[tuple]:
    split = [re.findall("[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1
                for k in range(window)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("window, chunk, bucket, per_cell", [(10, 8 << 20, 1 << 20, 2), (10, 500, 64, 2), (35, 500, 100, 200)])
def test_repeated_windows_are_cut_out(spark, monkeypatch, window, chunk, bucket, per_cell):
    """Also with many chunks and buckets, and with a sketch so small that it lets most windows through."""
    monkeypatch.setattr(window_dedup, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(window_dedup, "BUCKET_NUMBERS", bucket)
    monkeypatch.setattr(window_dedup, "BYTES_PER_CELL", per_cell)
    ids = [2 ** 60 + 1, *range(1, len(TEXTS) - 2), 3, None]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in zip(ids, TEXTS)],
                                 "doc_id long, text string, chunk int, kept string")
    found = window_dedup.cut_repeated_windows(docs, window).collect()
    expected = [(i, *r) for i, r in zip(ids, without_repeats(TEXTS, window))]
    assert Counter(tuple(r) for r in found) == Counter(expected)


def test_an_empty_table_gives_no_rows(spark):
    assert window_dedup.cut_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_sketch_cell_hides_a_repeated_window():
    texts = [joined(RNG.choice(PROSE, 300).tolist()) for _ in range(5)] + [joined(PROSE[:200])] * 2
    found = window_dedup.Windows(texts, 10, 50)
    counts = Counter(found.hashes.tolist())
    for cells in found.cells:
        sketch = np.bincount((cells % 50).astype(int), minlength=50)
        assert all(sketch[c % 50] >= counts[h] for c, h in zip(cells.tolist(), found.hashes.tolist()))


def test_numbers_survive_packing():
    numbers = np.sort(RNG.integers(0, 1 << 63, 100, np.uint64) * np.uint64(2))
    assert (window_dedup.unpacked(window_dedup.packed(numbers)) == numbers).all()
