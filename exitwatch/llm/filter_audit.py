"""What each text filter removes, alone and after the others, in every order of applying them.

A transducer driven by one table reads a text's UTF-8 bytes once.  Its state says
whether the byte before belongs to a word; state and byte give the events to count
(a word begins or ends, a capital, a code point, a symbol).  The word spans go into a
hash table that compares the words themselves, which gives the distinct ones.

The filters that a document fails are bits of a mask.  Documents are counted by part
and mask, and every order of filters is worked out from these few counts, so no order
reads the texts again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.llm.tables import prepare_workers, read
from exitwatch.sources.workspace import cut_lineage

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"
#: Each filter's letter and the bit of its failure.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}

BEGIN, END, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16
#: Word spans that go into the hash table at once.
SPANS = 1 << 16


def _events() -> tuple[np.ndarray, np.ndarray]:
    """The next state after each byte, and the events of each state and byte (row = state)."""
    byte = np.arange(256)
    word = ~np.isin(byte, list(SPACES))
    always = (CAPITAL * ((byte >= 65) & (byte <= 90)) + CODE_POINT * ((byte < 128) | (byte >= 192))
              + SYMBOL * np.isin(byte, list(SYMBOLS)))
    return word.astype(np.uint16), np.r_[always + BEGIN * word, always + END * ~word].astype(np.uint8)


NEXT_STATE, EVENTS = _events()


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals (A-Z), code points and symbols of a text."""
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    state = np.zeros(len(data) + 1, np.uint16)
    state[1:] = NEXT_STATE[data]
    events = EVENTS[data + (state[:-1] << 8)]
    begins = np.flatnonzero(events & BEGIN)
    ends = np.flatnonzero(events & END)
    if state[-1]:
        ends = np.r_[ends, len(data)]
    distinct: set[bytes] = set()
    for at in range(0, len(begins), SPANS):
        distinct.update(raw[a:b] for a, b in zip(begins[at:at + SPANS].tolist(), ends[at:at + SPANS].tolist()))
    return len(begins), len(distinct), *(int(np.count_nonzero(events & e)) for e in (CAPITAL, CODE_POINT, SYMBOL))


def failures(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and the ``mask`` of failed filters of every row.

    A null text counts as empty, a null part as the empty string.  A row repeats another
    if a smaller id has the same text anywhere in the table; a null id is neither smaller
    nor larger than any, and rows that repeat text and id do not count against each other.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("n_words long, n_distinct long, n_capitals long, n_code_points long, n_symbols long")
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([measure(t) for t in batch], columns=[
                "n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols"])

    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = cut_lineage(docs.select(F.col(f"`{key}`").alias("doc_id"), F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"),
                                   F.unhex(F.sha2(whole, 256)).alias("digest"), measured(whole).alias("m")))
    # Joined by text and id together, so that a text with very many copies does not land in one task.
    first = (rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).filter("doc_id is not null")
             .withColumn("first", F.lit(True)))
    failed = {"A": F.col("m.n_words") < MIN_WORDS,
              "B": 100 * F.col("m.n_distinct") < MIN_DISTINCT_PERCENT * F.col("m.n_words"),
              "C": 100 * F.col("m.n_capitals") > MAX_CAPITAL_PERCENT * F.col("m.n_code_points"),
              "D": F.col("m.n_symbols") > 0,
              "E": F.col("doc_id").isNotNull() & F.col("first").isNull()}
    mask = sum((F.when(failed[f], bit).otherwise(0) for f, bit in FILTERS.items()), F.lit(0))
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", mask.alias("mask"))


def _steps() -> Column:
    """Every step of every order: its place, its filter's bit and the bits of the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        for i, letter in enumerate(order):
            before = sum(FILTERS[f] for f in order[:i])
            steps.append({"filter_order": "".join(order), "step": i + 1, "bit": FILTERS[letter],
                          "before": sum(FILTERS[f] for f in order[:i])})
    # One constant: as many columns of their own would take the optimiser minutes.
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")


def interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents kept, removed and lost at every step of every filter order, one row per part and step.

    ``failed`` has ``doc_id``, ``part`` and ``mask``; ``labels`` has ``doc_id``, ``quality``
    and ``toxic`` (0 or 1; a repeated id counts once, and is 1 if any of its rows is).
    An empty table gives no rows.
    """
    known = labels.groupBy("doc_id").agg(F.coalesce(F.max("quality"), F.lit(0)).alias("quality"),
                                         F.coalesce(F.max("toxic"), F.lit(0)).alias("toxic"))
    counts = failed.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("toxic") == 1).alias("toxic"))
    steps = (counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
             .select("part", "masks", F.explode(_steps()).alias("at")).select("part", "masks", "at.*"))

    def total(chosen, count=lambda m: m["n"]) -> Column:
        return F.aggregate(F.filter("masks", chosen), F.lit(0).cast("long"), lambda sum_, m: sum_ + count(m))

    def holds(m: Column, bits: Column) -> Column:
        return m["mask"].bitwiseAND(bits) != 0

    bit, before = F.col("bit"), F.col("before")

    def removed(m: Column) -> Column:
        return holds(m, bit) & ~holds(m, before)

    # Of the orders, a filter removes a document in the share where it comes first of those it fails.
    orders = factorial(len(FILTERS))
    shares = F.array(*[F.lit(orders // k) for k in range(1, len(FILTERS) + 1)])
    return steps.select(
        "part", "filter_order", "step",
        total(lambda m: ~holds(m, bit.bitwiseOR(before))).alias("kept"),
        total(removed).alias("removed"),
        total(lambda m: holds(m, bit) & holds(m, before)).alias("redundant"),
        total(lambda m: m["mask"] == bit).alias("unique_fails"),
        total(removed, lambda m: m["good"]).alias("good_lost"),
        total(removed, lambda m: m["toxic"]).alias("toxic_lost"),
        total(lambda m: holds(m, bit), lambda m: m["n"] * F.element_at(shares, F.bit_count(m["mask"]))).alias("shapley"))


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter interactions per source of all documents."""
    return interactions(failures(read(spark, data_dir, "documents")), read(spark, data_dir, "labels"))
