"""The filter audit against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from exitwatch.llm import filter_audit

WORDS = " ".join(f"w{i}" for i in range(250))
TEXTS = [None, "", WORDS, WORDS, "same " * 300, "A B C " * 10, WORDS + " 5 % off", "Ünï 東京 #1 x y",
         WORDS.upper(), " \t\n\v\f\r", "x" * 5000, WORDS, "a b a b", "lone | bar"]


def failed(text: str) -> tuple[bool, ...]:
    words = re.findall("[^\x20\x09-\x0D]+", text)
    return (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)))


@pytest.mark.parametrize("text", [t or "" for t in TEXTS])
def test_one_pass_counts_what_patterns_count(text):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    assert filter_audit.measure(text) == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text),
                                          len(re.findall(r"[#$%&*|]", text)))


def test_every_step_of_every_order_matches_one_by_one_filtering(spark):
    parts = [None, "", "a", "b", "a"] * 3
    ids = [*range(len(TEXTS) - 3), 2, None, None]
    rows = list(zip(ids, TEXTS, parts))
    docs = spark.createDataFrame([(i, t, p, 7, "x") for i, t, p in rows],
                                 "doc_id long, text string, source string, mask int, part string")
    labels = [(0, 1, 0), (2, 1, 1), (2, 1, 0), (4, 0, 1), (5, None, None), (8, 1, 0), (99, 1, 1)]
    found = filter_audit.interactions(filter_audit.failures(docs),
                                      spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    expected = {}
    for part in {p or "" for p in parts[:len(rows)]}:
        own = []
        for i, t, p in rows:
            if (p or "") == part:
                copy = i is not None and any(j is not None and j < i and (u or "") == (t or "") for j, u, _ in rows)
                own.append((i, dict(zip("ABCDE", (*failed(t or ""), copy)))))
        taken = dict.fromkeys("ABCDE", 0)
        steps = {}
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                out = [d for d in left if d[1][letter]]
                all_failing = [d for d in own if d[1][letter]]
                left = [d for d in left if not d[1][letter]]
                taken[letter] += len(out)
                steps[order, step] = (len(left), len(out), len(all_failing) - len(out),
                                      sum(sum(d[1].values()) == 1 for d in all_failing),
                                      sum(d[0] in good for d in out), sum(d[0] in toxic for d in out))
        expected |= {(part, o, s): (*v, taken[o[s - 1]]) for (o, s), v in steps.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == expected


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failures(docs), labels).count() == 0
