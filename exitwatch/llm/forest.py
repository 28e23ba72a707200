"""Approximate nearest neighbours with a forest of sorted hash strings.

Vectors are dealt into blocks.  In a block every tree hashes each vector to a string
of sign bits and keeps the strings sorted, so all vectors that share a prefix with a
query lie next to each other.  A query starts at its longest prefix in every tree and
shortens the prefix in all trees at once until it has seen enough of the block's
vectors; those candidates are measured exactly.  The best of all blocks are merged.

Blocks have about the same size in any large table, so the share of rows seen, and
with it the recall, does not depend on the table.  Rows and queries are both cut into
blocks, so no task holds more than one block of each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exitwatch.llm.tables import prepare_workers, read


TREES = 64
BITS = 32
#: Vectors of a block that a query sees before it stops shortening prefixes.
SEEN = 1_500
BLOCK_ROWS = 5_000
BLOCK_QUERIES = 10_000
NEIGHBOURS = 10


class Forest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        self.middle = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], BITS))
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """A string of sign bits per tree and vector, first bit highest."""
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors - self.middle) @ p > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, least: int):
        """Per query, positions of at least ``least`` vectors that share its longest prefixes."""
        codes = self.codes(queries)
        ranges = []
        for length in range(BITS, -1, -1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            ranges.append([(np.searchsorted(s, c & ~rest, "left"), np.searchsorted(s, c | rest, "right"))
                           for s, c in zip(self.sorted, codes)])
        ranges = np.array(ranges)  # prefix length, tree, side, query
        totals = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=1)
        for q in range(len(queries)):
            seen = np.zeros(self.order.shape[1], bool)
            for level in range(int(np.argmax(totals[:, q] >= least)), BITS + 1):
                for order, (start, end) in zip(self.order, ranges[level, :, :, q]):
                    seen[order[start:end]] = True
                if np.count_nonzero(seen) >= least:
                    break
            yield np.flatnonzero(seen)


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int, seen: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of one block for each query, the query's own row apart."""
    found = []
    if len(rows) and len(queries):
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
        wanted = np.stack(queries["vector"]).astype(np.float64)
        least = min(len(ids), max(k + 1, seen))
        for query, own, near in zip(queries["vec_id"], wanted, Forest(vectors).candidates(wanted, least)):
            near = near[ids[near] != query]
            far = np.sqrt(((vectors[near] - own) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], far))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": far[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, seen: int = SEEN, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The nearest vectors found for each row that ``is_query`` selects, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance on
    the original vectors); ties go to the smaller id.  Null, zero and non-finite
    vectors take no part, and only vectors of equal length are compared.  Rows that
    repeat an id count as one if equal.  A table without usable vectors gives no rows.
    """
    prepare_workers(vectors.sparkSession)
    every = vectors.filter(usable(F.col(f"`{vector}`"))).select(
        F.col(f"`{key}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector"), is_query.alias("is_query"),
        F.size(f"`{vector}`").alias("length"))
    counts = every.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks = max(1, math.ceil(counts[0] / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(counts[1] / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        return df.select("vec_id", "vector", "length", F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(names[0]),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint")))
                         .alias(names[1]))

    rows = dealt(every, row_blocks, query_blocks, ("row_block", "query_block"))
    queries = dealt(every.filter("is_query"), query_blocks, row_blocks, ("query_block", "row_block"))
    blocks = ("length", "row_block", "query_block")
    found = rows.groupBy(*blocks).cogroup(queries.groupBy(*blocks)).applyInPandas(
        lambda a, b: search_block(a, b, k, seen), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth id."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
