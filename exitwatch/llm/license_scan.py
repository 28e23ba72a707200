"""Licence notices in documents, found by ordered signature rules.

A document's words are normalised to one lower-case, single-spaced line.  Exact
phrases give the base labels with their places.  For finer labels, the line is read
in overlapping passages, each long enough to hold any notice that starts in its
middle, and what lies around it.  A rule's regex runs where its keyword occurs, rules
are ordered by priority, and a detection that lies inside a longer one (or an equal
one of higher priority) is suppressed, so "general public license" inside "lesser
general public license" does not count.

Everything is a column expression over one row: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.llm.license_rules import marks, rules
from exitwatch.llm.tables import read

#: Phrases that are always reported, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything between words: ASCII other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of the longest notice, at least, and words between the starts of two passages.
_LONGEST, _STEP = 24, 30
_PASSAGE = rf"(?=((?:[^ ]++ ){{1,{_STEP + 2 * _LONGEST}}}))(?:[^ ]++ ){{1,{_STEP}}}"
#: Stands before the first word, so that the first passage has its middle there.
_BEFORE = "- " * _LONGEST


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table() -> Column:
    """The rules as one constant array, in order of priority."""
    return F.array(*[
        F.struct(F.lit(keyword).alias("keyword"), F.lit(label).alias("label"), F.lit(weight).alias("weight"),
                 F.lit(priority).alias("priority"), F.lit(pattern).alias("pattern"))
        for keyword, label, weight, priority, pattern in rules()])


def _matches(passage: Column, rule: Column) -> Column:
    """All matches of one rule in a passage, with their places."""
    hits = F.regexp_extract_all(passage, rule["pattern"], F.lit(0))

    def match(hit: Column, i: Column) -> Column:
        before = F.concat(F.slice(F.split(passage, rule["pattern"], -1), F.lit(1), i + 1), F.slice(hits, F.lit(1), i))
        return F.struct(rule["label"].alias("label"), rule["weight"].alias("weight"),
                        rule["priority"].alias("priority"), F.length(F.array_join(before, "")).alias("start"),
                        F.length(hit).alias("size"))

    return F.transform(hits, match)


def _detections(passage: Column, table: Column) -> Column:
    """What the rules find in the middle of one passage, without matches inside a better one."""
    found = F.flatten(F.transform(F.filter(table, lambda r: F.contains(passage, r["keyword"])),
                                  lambda r: _matches(passage, r)))
    first, end = (F.length(F.substring_index(passage, " ", n + 1)) for n in (_LONGEST, _LONGEST + _STEP))

    def inside(d: Column, other: Column) -> Column:
        holds = (other["start"] <= d["start"]) & (other["start"] + other["size"] >= d["start"] + d["size"])
        return holds & ((other["size"] > d["size"]) | (other["priority"] < d["priority"]))

    return F.filter(found, lambda d: (d["start"] >= first) & (d["start"] < end)
                    & ~F.exists(found, lambda other: inside(d, other)))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence labels per document.

    Returns the key, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (smallest and largest start among them,
    counted in words from 0; null without any), ``base_labels``, ``labels`` (base
    and rule labels, distinct, sorted, comma-joined; empty without any) and
    ``score`` (strongest evidence, 0 to 1).  A null text counts as empty; every
    input row gives one row, repeated rows included.
    """
    words = docs.select(F.col(f"`{key}`").alias("doc_id"), F.trim(F.regexp_replace(
        F.coalesce(F.col(f"`{text}`"), F.lit("")), _BETWEEN, " ")).alias("words"))
    marked = words.select(
        "doc_id", F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).alias("n_words"),
        F.when(F.col("words").rlike(f"(?i){marks()}"),
               F.concat(F.lit(" "), F.translate("words", _UPPER, _LOWER), F.lit(" "))).alias("line"))
    line = F.col("line")
    places = []
    for phrase, label in PHRASES.items():
        held = F.contains(line, F.lit(f" {phrase} "))
        places.append(F.when(held, F.struct(
            F.lit(label).alias("label"),
            F.regexp_count(line, F.lit(f" {phrase}(?= )")).alias("count"),
            _spaces(F.substring_index(line, f" {phrase} ", 1)).alias("first"),
            (F.col("n_words") - _spaces(F.substring_index(line, f" {phrase} ", -1))
             - len(phrase.split())).alias("last"))))
    found = marked.select(
        "doc_id", "n_words", F.array_compact(F.array(*places)).alias("base"),
        F.when(line.isNotNull(), F.flatten(F.transform(
            F.filter(F.array_distinct(F.regexp_extract_all(F.concat(F.lit(_BEFORE), F.ltrim(line)), F.lit(_PASSAGE),
                                                           F.lit(1))), lambda p: p.rlike(marks())),
            lambda p: _detections(F.concat(F.lit(" "), p), _rule_table())))).alias("detected"))
    base = F.col("base")
    base_labels = F.array_sort(F.array_distinct(base["label"]))
    labels = F.array_sort(F.array_union(base["label"], F.coalesce(F.col("detected")["label"],
                                                                  F.array().cast("array<string>"))))
    evidence = F.greatest(F.array_max(F.col("detected")["weight"]), F.when(F.size(base) > 0, F.lit(0.5)),
                          F.lit(0.0))
    return found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"),
        F.aggregate(base["count"], F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n_base"),
        F.array_min(base["first"]).cast("bigint").alias("first_word"),
        F.array_max(base["last"]).cast("bigint").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        evidence.alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan(read(spark, data_dir, "documents"))
