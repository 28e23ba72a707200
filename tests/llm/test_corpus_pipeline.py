"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int"


def prose(seed: int, words: int, letters: str = "abcdefghijklmnop", size: int = 5) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), size)) for _ in range(words))


@pytest.mark.parametrize("size", [1, 5])
def test_a_passage_of_51_words_is_cut_out_of_unlike_documents(spark, size):
    passage, short = prose(1, 51, "qrstuvwxyz", size), prose(2, 30, "qrstuvwxyz")
    texts = [f"{prose(3, 90)} {passage} {prose(4, 90)} {short}.", f"{prose(5, 90)}, {passage}, {prose(6, 90)}, {short}!"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], SCHEMA)
    left = [r.text for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()]
    assert len(left) == 2 and not any(passage in t for t in left) and all(short in t for t in left)


def test_filters_keep_rows_without_id_and_one_of_repeated_rows(spark):
    texts = [(None, prose(1, 200)), (None, prose(2, 200)), (7, prose(3, 200)), (7, prose(3, 200)), (7, prose(4, 200)),
             (8, prose(3, 200)), (None, prose(4, 200))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts], SCHEMA)
    left = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in left} == {texts[i] for i in (0, 1, 2, 4)} and len(left) == 4


def test_quality_rules_judge_each_row_by_itself(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    good = spark.read.parquet(f"{folder}/documents.parquet").join(
        spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1"), "doc_id").select("text").limit(3).collect()
    texts = [(None, good[0].text), (-1, good[1].text), (-1, good[1].text), (-1, "too short"), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts], SCHEMA)
    left = corpus_pipeline.quality_rules(spark, docs, folder).collect()
    assert sorted((str(r.doc_id), r.text) for r in left) == sorted((str(i), t) for i, t in texts[:3])


#: Every name that an operator adds to its rows, as extra columns of the documents.
EXTRA = ["row", "doc", "verdict", "cut", "kept", "n_removed", "n_bytes", "n_spans", "chunk", "print", "component_id",
         "fingerprint", "text_hash", "unnamed"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_odd_rows_and_clashing_columns(spark, name, stage):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = [None, "", prose(1, 200), prose(2, 80) + " password = Zk29xQ71mm", prose(1, 200)]
    docs = spark.createDataFrame([(i, t, len(t or ""), *range(len(EXTRA))) for i, t in enumerate(texts)],
                                 SCHEMA + "".join(f", {c} int" for c in EXTRA))
    assert stage(spark, docs.limit(0), folder).count() == 0
    found = stage(spark, docs, folder)
    rows = found.collect()
    if name != "packing":
        assert found.columns == docs.columns
        assert all([r[c] for c in EXTRA] == list(range(len(EXTRA))) for r in rows)
        assert all(r.n_chars == len(r.text or "") for r in rows)


def test_secrets_are_replaced(spark):
    """The credentials are made up for the test."""
    texts = ["the password = Zk29xQ71mm was here", "nothing to hide"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], SCHEMA)
    left = [r.text for r in corpus_pipeline.secrets(spark, docs, "").orderBy("doc_id").collect()]
    assert "Zk29xQ71mm" not in left[0] and left[0].startswith("the ") and left[0].endswith(" was here")
    assert left[1] == texts[1]


def test_packing_places_every_document(spark):
    docs = spark.createDataFrame([(i, prose(i, 50 * i), 0) for i in range(1, 30)], SCHEMA)
    pieces = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == set(range(1, 30))
    for doc in range(1, 30):
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc)
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
