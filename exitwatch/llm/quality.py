"""Quality rules: plain text statistics and a likelihood ratio against trusted text.

Every text becomes counts of hashed byte 4-grams.  Two multinomials are estimated:
one from trusted documents, one from the whole corpus.  A document's score is the
mean log ratio of the two over its n-grams, so length does not matter; documents
below the threshold go.  The threshold is fixed from the trusted documents
themselves (a low quantile of their scores), so the same tables always give the
same verdicts.

The corpus is read twice: once to count (each task sends one total per hash bucket,
never its texts) and once to judge.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.llm.tables import prepare_workers, read
from exitwatch.operators.quantiles import quantile_edges
from exitwatch.sources.workspace import cut_lineage


BUCKET_BITS = 16
#: Every other one of this many trusted documents (the smallest hashes of ids) is fitted on; all others
#: set the threshold.
TRUSTED_ROWS = 5_000
#: Share of the trusted documents that may lie below the threshold.
TRUSTED_LOSS = 0.005
#: A verdict needs this much worse a score than the threshold's own document.
MARGIN = 0.02
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SPACE = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"


def buckets(text: str) -> np.ndarray:
    """Hash buckets of a text's byte 4-grams (none if it is shorter)."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return np.empty(0, np.uint32)
    grams = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows) if len(set(windows)) < len(windows) else {}
    covered, end = 0, 0
    for i, window in enumerate(windows if counts else ()):
        if counts[window] > 1:
            covered += i + 3 - max(end, i)
            end = i + 3
    return covered


def statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, words in repeated windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size = 1 << BUCKET_BITS
    raw, trusted = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in batches:
        for text, is_trusted in zip(batch["text"], batch["trusted"]):
            if text:
                counts = np.bincount(buckets(text), minlength=size) if len(text) > size else None
                if counts is None:
                    np.add.at(raw, found := buckets(text), 1)
                    if is_trusted:
                        np.add.at(trusted, found, 1)
                else:
                    raw += counts
                    trusted += counts * bool(is_trusted)
    used = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": used, "raw": raw[used], "trusted": trusted[used]})


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Per hash bucket, the log of its trusted share over its corpus share.

    The trusted share is averaged with the corpus share: n-grams that the trusted
    documents happen to lack then count against a text, but not without bound.

    ``docs`` has ``doc_id`` and ``text``; ``trusted_ids`` has a bounded number of ids.
    """
    flagged = docs.join(F.broadcast(trusted_ids.select("doc_id", F.lit(True).alias("trusted"))),
                        "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    totals = (flagged.mapInPandas(_counts, "bucket int, raw long, trusted long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas())
    raw, trusted = np.ones(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    raw[totals["bucket"]] += totals["raw"]
    trusted[totals["bucket"]] += totals["trusted"]
    raw /= raw.sum()
    return np.log((trusted / max(1, trusted.sum()) + raw) / 2) - np.log(raw)


def score(text: str, ratios: np.ndarray) -> float:
    """Mean log ratio over the text's n-grams; 0 without any."""
    found = buckets(text)
    return float(ratios[found].mean()) if len(found) else 0.0


def with_verdict(rows: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows as they are, with statistics, score and verdict in the column ``verdict``.

    ``trusted_ids`` (``doc_id``) names documents known to be good: a bounded sample is
    fitted on, and the scores of all others set the threshold.  Without any, only the
    plain rules decide.  A null text counts as empty and fails the word minimum.
    Every row is judged by its own text, whatever its id.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    docs = rows.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    trusted_ids = trusted_ids.select("doc_id").distinct()
    chosen = trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
    ids = [r[0] for r in chosen.collect()]
    fitted = spark.createDataFrame([(i,) for i in ids[::2]], chosen.schema)
    held_out = trusted_ids.join(F.broadcast(fitted), "doc_id", "left_anti")
    sent = spark.sparkContext.broadcast(log_ratios(docs, fitted))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: score(t or "", sent.value)).astype(float)

    # Scored before the join, so that no texts are shuffled.
    known = cut_lineage(docs.filter(F.length("text") > 0).select("doc_id", scores("text").alias("score"))
                        .join(held_out, "doc_id").select("score"))
    threshold = -np.inf if known.isEmpty() else quantile_edges(known, "score", [TRUSTED_LOSS])[0] - MARGIN

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "score double")
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = [(*statistics(t or ""), score(t or "", sent.value)) for t in batch]
            yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines",
                                              "n_repeat_words", "score"])

    found = F.col("verdict")
    failed = ((found["n_words"] < MIN_WORDS)
              | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]))
    return rows.withColumn("verdict", measured(F.col(f"`{text}`"))).withColumn("verdict", F.struct(
        "verdict.*", failed.alias("base_failed"), (~failed & (found["score"] >= threshold)).alias("kept")))


def judge(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, statistics, score and verdict of every row, as ``with_verdict`` finds them."""
    rows = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return with_verdict(rows, trusted_ids).select("doc_id", "verdict.*")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good."""
    return read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents, against those labelled as good."""
    judged = judge(read(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")
