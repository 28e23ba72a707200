"""How far the sources of each language differ in their use of words.

Terms are counted per group (a language and a source).  A group's count of a term is
the term's level there, and a level has one smoothed share.  The divergence of two
groups is a sum over terms of a function of their two levels, so it needs only their
joint table: how many terms have which pair of levels.  Blocks of terms are written as
indicator columns, one for each group and level.  Such a matrix multiplied by its own
transpose holds the joint tables of all pairs of groups at once.  They are priced
there, and only one number per pair leaves a task.

Shares are integers (parts in 1,000,000,000) and all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exitwatch.llm.tables import prepare_workers, read
from exitwatch.sources.workspace import cut_lineage

#: Documents of a language that must hold a term.
MIN_DOCS = 3
WHOLE = 1_000_000_000
#: Ranks of the terms reported per group.
TOP_TERMS = 200
#: Distinct terms of all groups that a task counts before it passes the counts on.
HELD_TERMS = 500_000
#: Terms and indicator columns multiplied at once.
BLOCK_TERMS, BLOCK_COLUMNS = 64, 1024

#: ASCII capitals become small letters, all other ASCII but letters spaces; other bytes stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term per group."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pd.DataFrame]:
        for (lang, source), (places, docs) in found.items():
            if places:
                yield pd.DataFrame({"lang": lang, "source": source, "n": places.values(),
                                    "term": [t.decode("utf-8", "replace") for t in places], "docs": [docs[t] for t in places]})
        found.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            places, docs = found[lang, source]
            terms = terms_of(text)
            places.update(terms)
            docs.update(set(terms))
        if sum(len(places) for places, _ in found.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def shares(levels: np.ndarray, occurrences: int, terms: int) -> np.ndarray:
    """Smoothed share of each level in a group with so many occurrences of so many kept terms."""
    return np.array([1 + WHOLE * (n + 1) // (occurrences + terms) for n in levels.tolist()], np.int64)


def divergences(levels: np.ndarray, occurrences: list[int], terms: int) -> np.ndarray:
    """Summed divergence of each group (row) from each other (column) over a block of terms.

    ``levels`` has a row per term and a column per group; ``occurrences`` are the groups'
    sums over all of the language's ``terms`` kept terms.
    """
    found = [np.unique(column, return_inverse=True) for column in levels.T]
    price = np.concatenate([shares(own, n, terms) for (own, _), n in zip(found, occurrences)])
    group = np.repeat(np.arange(len(found)), [len(own) for own, _ in found])
    first = np.searchsorted(group, np.arange(len(found)))
    # Sums of ones stay exact in single precision.
    indicators = np.zeros((len(levels), len(price)), np.float32)
    for at, (_, level) in zip(first, found):
        indicators[np.arange(len(levels)), at + level] = 1
    out = np.zeros((len(found), len(found)), np.int64)
    blocks = range(0, len(price), BLOCK_COLUMNS)
    for a in blocks:
        for b in blocks:
            joint = indicators[:, a:a + BLOCK_COLUMNS].T @ indicators[:, b:b + BLOCK_COLUMNS]
            i, j = np.nonzero(joint)
            p, q = price[a + i], price[b + j]
            np.add.at(out, (group[a + i], group[b + j]), (p - q) * (p - q) // q * joint[i, j].astype(np.int64))
    return out


def _priced(groups: dict[str, dict[str, int]], kept: dict[str, int]):
    def priced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            # Terms of like frequency have many levels in common, which keeps the blocks narrow.
            for lang, rows in batch.sort_values("total").groupby("lang"):
                place = {source: i for i, source in enumerate(groups[lang])}
                levels = np.zeros((len(rows), len(place)), np.int64)
                for row, sources, counts in zip(levels, rows["sources"], rows["counts"]):
                    row[[place[s] for s in sources]] = counts
                for at in range(0, len(levels), BLOCK_TERMS):
                    block = divergences(levels[at:at + BLOCK_TERMS], list(groups[lang].values()), kept[lang])
                    sums[lang] = sums.get(lang, 0) + block
        for lang, values in sums.items():
            names = list(groups[lang])
            yield pd.DataFrame({"lang": lang, "source": np.repeat(names, len(names)), "item": names * len(names),
                                "value": values.ravel()})

    return priced


def _share(n: str, occurrences: str, terms: str) -> Column:
    return F.expr(f"1 + cast({WHOLE} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0))"
                  f" div cast({occurrences} + {terms} as decimal(20, 0))")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Rank, per language and source, the other sources and the terms by divergence.

    Rows of part ``pair`` compare a group with every other source of its language over all
    kept terms; rows of part ``term`` list the terms that a source uses more than its
    language does, the ``TOP_TERMS`` first ranks.  Nulls in any column count as empty;
    a language without kept terms has pairs of value 0; an empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    given = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    # Dealt by term before any grouping: both groupings then need no shuffle of their own.
    counts = (given.mapInPandas(_counted, "lang string, source string, term string, n long, docs long")
              .repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = cut_lineage(counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"),
        F.collect_list("n").alias("counts")).filter(F.col("docs") >= MIN_DOCS).drop("docs"))
    used = terms.select("lang", "term", "total", F.explode(F.arrays_zip("sources", "counts")).alias("u")).select(
        "lang", "term", "total", F.col("u.sources").alias("source"), F.col("u.counts").alias("n"))
    languages = terms.groupBy("lang").agg(F.sum("total").alias("lang_places"), F.count("*").alias("kept"))
    groups = cut_lineage(
        given.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("places")), ["lang", "source"], "left")
        .join(languages, "lang", "left").fillna(0))

    # A row per group; the result itself has one per pair of groups.
    places: dict[str, dict[str, int]] = defaultdict(dict)
    kept = {}
    for row in groups.collect():
        places[row["lang"]][row["source"]] = row["places"]
        kept[row["lang"]] = row["kept"]
    values = (terms.mapInPandas(_priced(dict(places), kept), "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .filter("source != item").join(values, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    over = (used.join(groups, ["lang", "source"])
            .withColumn("p", _share("n", "places", "kept")).withColumn("q", _share("total", "lang_places", "kept"))
            .filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                    F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(over.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_TERMS)))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read(spark, data_dir, "documents"))
