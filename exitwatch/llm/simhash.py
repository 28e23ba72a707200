"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint of 64 bits is cut into three segments.  Two fingerprints that differ in
at most four bits have a segment in which they differ in at most one, so they share a
variant of that segment with one bit left out.  All fingerprints are indexed under
their 64 variants; those that meet under one are compared in full.

Equal fingerprints are merged first.  Inside a bucket not all pairs are written out:
each fingerprint is linked to one other of its group (a spanning star), which keeps
every connection and stays linear in the bucket's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.llm.components import components
from exitwatch.llm.tables import prepare_workers, read
from exitwatch.sources.workspace import cut_lineage

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles (lower-case A-Z, repeats count), as a signed long.

    A text with fewer words is one shingle; without words the fingerprint is zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    last = (ends[shingle - 1:] - 1).tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def variants(print_: Column) -> Column:
    """The 64 index keys of a fingerprint: segment and left-out bit, then the segment without it."""
    keys = []
    for start, width in SEGMENTS:
        segment = F.shiftrightunsigned(print_, start).bitwiseAND(F.lit((1 << width) - 1))
        keys += [F.lit((start + bit) << 32).bitwiseOR(segment.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << bit))))
                 for bit in range(width)]
    return F.array(*keys)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of fingerprints held as signed longs."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def star(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Link the fingerprints of one bucket: (fingerprint, centre of its linked group)."""
    rest, nodes, centres = prints, [], []
    while len(rest) > 1:
        centre, rest, queue = rest[0], rest[1:], [rest[0]]
        while queue and len(rest):
            near = distance(rest, queue.pop()) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                nodes.append(found)
                centres.append(np.full(len(found), centre))
    empty = np.empty(0, prints.dtype)
    return np.concatenate(nodes or [empty]), np.concatenate(centres or [empty])


def _linked(max_bits: int):
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stars of all buckets of a partition sorted by key; one bucket at a time is held."""
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def stars(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(keys)])
            pairs = starts[sizes == 2]
            pairs = pairs[distance(prints[pairs], prints[pairs + 1]) <= max_bits]
            nodes, centres = [prints[pairs + 1]], [prints[pairs]]
            for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                a, b = star(prints[at:at + size], max_bits)
                nodes.append(a)
                centres.append(b)
            return pd.DataFrame({"a": np.concatenate(nodes), "b": np.concatenate(centres)}).drop_duplicates()

        for batch in batches:
            keys, prints = np.r_[keys, batch["key"]], np.r_[prints, batch["print"]]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if whole:
                yield stars(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield stars(keys, prints)

    return linked


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Documents whose fingerprints differ in at most ``max_bits`` (up to 4) bits are
    linked; ``component_id`` is the smallest key reachable over links, itself
    included.  A null text counts as empty; repeated rows are linked like any other;
    an empty table gives an empty result.
    """
    if max_bits > 4:
        raise ValueError("three segments with one bit left out find at most four differing bits")
    prepare_workers(docs.sparkSession)

    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) if t else 0 for t in batch], dtype="int64")

    marked = cut_lineage(docs.select(F.col(f"`{key}`").alias("doc_id"),
                                     F.pandas_udf(prints, "long")(F.col(f"`{text}`")).alias("print")))
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    index = distinct.select(F.explode(variants(F.col("print"))).alias("key"), "print")
    edges = (index.repartition("key").sortWithinPartitions("key", "print")
             .mapInPandas(_linked(max_bits), "a long, b long"))
    roots = components(edges)
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = grouped.join(smallest, "root").select("print", "component_id")
    return marked.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))
