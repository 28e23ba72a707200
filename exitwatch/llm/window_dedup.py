"""Removal of word windows that occur more than once, found through a count-min sketch.

Documents are dealt into chunks of some megabytes, and every question about the corpus
goes the same way: a chunk sends numbers, sorted and each at most twice, to the buckets
that own their ranges; a bucket adds up what all chunks sent, and tells each chunk with
one bit per number whether it was seen twice.

1. The numbers are the cells of a chunk's own count-min sketch.  The merged counts are
   never below a window's true count, so a window with a cell seen once is unique.
2. The numbers are the hashes of the windows that may be repeated.  These counts are
   exact, up to equal 64-bit hashes of different windows that the sketch let through.

A window that very many documents share is one number per chunk, so no bucket is hot,
and the sketch grows with the corpus without lying whole in any task.  Texts are
shuffled once; the three passes over the chunks share that shuffle.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.llm.rolling import Sums, mixed
from exitwatch.llm.tables import prepare_workers, read

#: Words of a window.
WINDOW = 35
#: Bytes of text in a chunk, and numbers in a bucket, on average.
CHUNK_BYTES, BUCKET_NUMBERS = 8 << 20, 1 << 20
#: Rows of the sketch; each has a cell for every two bytes of text, which is several per word.
DEPTH, BYTES_PER_CELL = 2, 2
#: Bytes hashed at once.
STEP = 1 << 20

_SPACE = re.compile(rb"[\t-\r ]")
_IS_WORD = ~np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some text begins, and its hash."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(raw):
        space = _SPACE.search(raw, at + STEP)  # so that no word is cut
        end = space.start() if space else len(raw)
        data = np.frombuffer(raw, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False, append=False))
        starts.append(edges[::2] + at)
        hashes.append(mixed(Sums(_BYTE_VALUES[data]).spans(edges[::2], edges[1::2])))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


class Windows:
    """All windows of some texts: their first words, hashes and cells of the sketch."""

    def __init__(self, texts: list[str], size: int, width: int):
        raws = [t.encode("utf-8", "surrogatepass") for t in texts]
        ends = np.cumsum([len(r) + 1 for r in raws]) if raws else np.empty(0, np.int64)
        starts, words = word_hashes(b" ".join(raws))
        #: The words before the end of each text.
        self.ends = np.searchsorted(starts, ends)
        last = np.repeat(self.ends, np.diff(self.ends, prepend=0))
        self.first = np.flatnonzero(np.arange(len(words)) + size <= last)
        self.hashes = mixed(Sums(words).spans(self.first, self.first + size))
        cells = mixed(Sums(mixed(words)).spans(self.first, self.first + size))
        self.cells = [np.uint64(row * width) + mixed(cells + np.uint64(row)) % np.uint64(width) for row in range(DEPTH)]


def packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers as their differences, low bytes first: the high ones are zeros that compress well."""
    return np.diff(numbers, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def questions(chunk: int, numbers: np.ndarray, span: int) -> pd.DataFrame:
    """A chunk's numbers for each bucket of ``span`` numbers; those found twice or more go twice."""
    numbers = np.sort(numbers)
    numbers = numbers[np.r_[True, True, numbers[2:] != numbers[:-2]][:len(numbers)]]
    buckets = numbers // np.uint64(span)
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    begins = np.r_[0, cuts][:len(numbers)]
    return pd.DataFrame({"chunk": chunk, "bucket": buckets[begins].astype(np.int64),
                         "numbers": [packed(part) for part in np.split(numbers, cuts)][:len(begins)]})


def _once(numbers: np.ndarray) -> np.ndarray:
    """Sorted numbers without their repeats."""
    return numbers[np.r_[True, numbers[1:] != numbers[:-1]][:len(numbers)]]


def seen_twice(asked: pd.DataFrame) -> pd.DataFrame:
    """For each chunk that asked a bucket, a bit for each of its different numbers: seen twice or not."""
    sent = [unpacked(n) for n in asked["numbers"]]
    merged = np.sort(np.concatenate(sent))
    twice = np.r_[_once(merged[1:][merged[1:] == merged[:-1]]), ~np.uint64(0)]

    def bits(numbers: np.ndarray) -> bytes:
        own = _once(numbers)
        return len(own).to_bytes(8, "little") + np.packbits(twice[np.searchsorted(twice, own)] == own).tobytes()

    return asked[["chunk", "bucket"]].assign(answer=[bits(n) for n in sent])


def repeated(numbers: np.ndarray, answers: pd.DataFrame) -> np.ndarray:
    """Which of a chunk's numbers were seen twice, from the answers to its questions."""
    order = np.argsort(numbers)
    new = np.diff(numbers[order], prepend=np.uint64(0)) != 0
    new[:1] = True
    found = [np.unpackbits(np.frombuffer(a, np.uint8, offset=8), count=int.from_bytes(a[:8], "little"))
             for a in answers.sort_values("bucket")["answer"]]
    out = np.zeros(len(numbers), bool)
    if found:
        out[order] = np.concatenate(found).astype(bool)[np.cumsum(new) - 1]
    return out


def cut_repeated_windows(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a window of ``window`` words found more than once.

    Windows are judged on the texts as given, overlaps and repeats inside one text
    included, and never cross texts.  Returns one row per row of the input: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.
    A null text counts as empty; ids may be null or repeated; an empty table gives no rows.
    """
    prepare_workers(docs.sparkSession)
    # Ids travel as text: among nulls, pandas would round large numbers.
    given = docs.select(F.col(f"`{key}`").cast("string").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = size // BYTES_PER_CELL + 1
    # Every number space is cut into ranges, so that a bucket gets about as many numbers at any size.
    cell_span = min(width * DEPTH, 2 * BUCKET_NUMBERS)
    hash_span = (1 << 64) // (1 + size // (8 * BUCKET_NUMBERS)) - 1
    chunks = given.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // CHUNK_BYTES)))
    asked, told = "chunk long, bucket long, numbers binary", "chunk long, bucket long, answer binary"

    def ask_cells(rows: pd.DataFrame) -> pd.DataFrame:
        found = Windows(rows["text"].tolist(), window, width)
        return questions(rows["chunk"].iloc[0], np.concatenate(found.cells), cell_span)

    def candidates(found: Windows, answers: pd.DataFrame) -> np.ndarray:
        """Windows whose least count in the merged sketch is above one."""
        seen = repeated(np.concatenate(found.cells), answers[answers["step"] == 1])
        return seen.reshape(DEPTH, -1).all(axis=0)

    def ask_hashes(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = Windows(rows["text"].tolist(), window, width)
        return questions(rows["chunk"].iloc[0], found.hashes[candidates(found, answers)], hash_span)

    def cut(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = Windows(rows["text"].tolist(), window, width)
        may = np.flatnonzero(candidates(found, answers))
        begins = found.first[may[repeated(found.hashes[may], answers[answers["step"] == 2])]]
        depth = np.zeros((found.ends[-1] if len(found.ends) else 0) + 1, np.int64)
        depth[begins] += 1
        np.subtract.at(depth, begins + window, 1)
        gone = np.cumsum(depth[:-1]) > 0
        out, first = [], 0
        for doc, text_, end in zip(rows["doc_id"], rows["text"], found.ends.tolist()):
            words, removed = text_.encode("utf-8", "surrogatepass").split(), gone[first:end]
            kept = compress(words, (~removed).tolist()) if removed.any() else words
            out.append((doc, len(words), int(removed.sum()), b" ".join(kept).decode("utf-8", "surrogatepass")))
            first = end
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"])

    by_chunk = chunks.groupBy("chunk")
    cells = (by_chunk.applyInPandas(ask_cells, asked).groupBy("bucket").applyInPandas(seen_twice, told)
             .withColumn("step", F.lit(1)))
    hashes = (by_chunk.cogroup(cells.groupBy("chunk")).applyInPandas(ask_hashes, asked)
              .groupBy("bucket").applyInPandas(seen_twice, told).withColumn("step", F.lit(2)))
    found = by_chunk.cogroup(cells.unionByName(hashes).groupBy("chunk")).applyInPandas(
        cut, "doc_id string, n_words long, n_removed long, kept string")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[key].dataType))


def documents_without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left."""
    cut = cut_repeated_windows(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
