"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns a DataFrame
that is written as Parquet and read again, so a lost executor costs one stage at most.
All stages but the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.llm import packing, quality, secret_scan, simhash, substring_dedup
from exitwatch.llm.tables import read
from exitwatch.sources.workspace import table_path

#: Words of the shortest repeated passage that is cut out.
PASSAGE_WORDS = 51


def _nested(docs: DataFrame) -> DataFrame:
    """Id and text beside all columns in ``doc``, where no name can clash with those that a stage adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with another text, and their length where it is a column."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length(F.coalesce("text", F.lit(""))).cast(kind))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality.with_verdict(_nested(docs), quality.trusted_documents(spark, data_dir))
    return judged.filter("verdict.kept").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Ids may be null (these come last) or repeated, so a row is known by its id and text;
    of rows that repeat both, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    known = _nested(docs).withColumn("row", row)
    found = simhash.near_duplicates(known, key="row")
    first = found.filter("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    return known.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; broken characters at a cut go too.

    A passage has ``PASSAGE_WORDS`` words or ``substring_dedup.WINDOW`` bytes at least.
    """
    cut = substring_dedup.cut_repeats(docs, PASSAGE_WORDS, words=True, least_words=PASSAGE_WORDS)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(substring_dedup.readable(F.col("kept")))
    row = F.col("row")
    return _with_text(cut.select(*[text.alias(c) if c == "text" else row.getField(c).alias(c) for c in docs.columns]),
                      F.col("text"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _with_text(docs, secret_scan.redacted(F.col("text"), spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into token windows."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = table_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
