"""Source divergence against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from exitwatch.llm import divergence

RNG = np.random.default_rng(3)
VOCABULARY = ["the", "The", "Ünïcode", "東京", "data2data", "under_score", "z\u0085z", "rare", *(f"w{c}" for c in "abcdefghijk")]


def texts(n: int) -> list[tuple]:
    rows = [(" ".join(RNG.choice(VOCABULARY, RNG.integers(1, 60))), lang, source)
            for lang, source in zip(RNG.choice(["en", "de", "xx"], n, p=[0.6, 0.35, 0.05]), RNG.choice(["a", "b", "c"], n))]
    return [*rows, (None, "en", "only null"), ("12 34 --", None, None), ("word", "fr", "a"), ("word", "fr", None),
            ("the " * 3000, "en", "a"), ("", "de", "")]


def expected(rows: list[tuple]) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            over = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, ranks in (("pair", pairs, None), ("term", over, 5)):
                ranked = sorted(found, key=lambda v: (-v[0], v[1].encode()))[:ranks]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("columns", [3, 1024])
def test_divergences_match_term_by_term_sums(spark, monkeypatch, columns):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", columns)
    monkeypatch.setattr(divergence, "TOP_TERMS", 5)
    rows = texts(150)
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows)


def test_joint_tables_price_every_pair_of_levels():
    levels = RNG.integers(0, 4, (200, 5))
    places = levels.sum(0).tolist()
    p = np.stack([divergence.shares(levels[:, g], places[g], 200) for g in range(5)], axis=1)
    apart = (p[:, :, None] - p[:, None, :]) ** 2 // p[:, None, :]
    assert (divergence.divergences(levels, places, 200) == apart.sum(0)).all()


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0
