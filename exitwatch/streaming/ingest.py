"""Streaming ingest of finance filings and enrollment lines into current panels.

Both jobs read a folder of Parquet files as a stream with a declared schema
(``readStream`` never infers), and append each micro-batch to a store that keeps one
row per entity and year (see ``exitwatch.streaming.store``).  The stream's
checkpoint records which files were consumed, so a stopped job resumes where
it left off; the merge is key-wise and order-free (latest submission wins for
finance, smallest headcount wins for enrollment), so late rows are never
dropped and the final panel equals the batch panel over the same rows.

No watermark is set on purpose: revisions may arrive years late.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitwatch.config import ENDOWMENT_INDICATOR, FINANCE_FLAGS, FINANCE_MEASURES
from exitwatch.operators.latest import latest_per_key
from exitwatch.plans.panels import (
    ENROLLMENT_PANEL_COLUMNS, FINANCE_PANEL_COLUMNS, enrollment_lines, parse_finance_cells,
    split_null_keys,
)
from exitwatch.sources.tables import ENROLLMENT_COUNTS_SCHEMA, FINANCE_FILINGS_SCHEMA
from exitwatch.streaming.store import Store, entity_bucket

log = logging.getLogger("exitwatch")

_RAW_VALUES = [*FINANCE_MEASURES, ENDOWMENT_INDICATOR, *FINANCE_FLAGS]
# Stored form of the finance panel: the winning raw row per key, needed to merge later arrivals.
FINANCE_STORE_SCHEMA = T.StructType(
    [FINANCE_FILINGS_SCHEMA[c] for c in ("unitid", "year", "submitted_at")]
    + [FINANCE_FILINGS_SCHEMA[c] for c in _RAW_VALUES]
    + [T.StructField("bucket", T.IntegerType())])


def latest_raw(df: DataFrame) -> DataFrame:
    """One stored row per (unitid, year): the latest submission (ties: greatest row)."""
    latest = latest_per_key(df, ["unitid", "year"], "submitted_at", _RAW_VALUES)
    return latest.withColumn("bucket", entity_bucket("unitid"))


def finance_panel_from_store(store: DataFrame) -> DataFrame:
    """The typed finance panel from its stored form."""
    return parse_finance_cells(store.select(*FINANCE_PANEL_COLUMNS))


def _run(query_builder, available_now: bool, max_files: int | None, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def ingest_finance(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int = 1, available_now: bool = True):
    """Stream finance filings from ``source_dir`` into the stored panel at ``table_dir``.

    Rows without a unitid are appended to ``<table_dir>_quarantine`` (one
    folder per batch, so a replay rewrites rather than duplicates them).
    Returns the streaming query (finished when ``available_now``).
    """
    stream = (spark.readStream.schema(FINANCE_FILINGS_SCHEMA)
                   .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    store = finance_store(spark, table_dir)
    quarantine = f"{table_dir}_quarantine"

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        keyed, rejected = split_null_keys(batch, ("unitid", "year"))
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch={epoch_id}")
        log.info("finance batch %d added %d entity-years", epoch_id, store.append(keyed))

    return _run(stream.writeStream.foreachBatch(upsert), available_now, max_files_per_trigger,
                f"{checkpoint_dir}/stream")


def finance_store(spark: SparkSession, table_dir: str) -> Store:
    return Store(spark, table_dir, FINANCE_STORE_SCHEMA, latest_raw)


def read_finance_store(spark: SparkSession, table_dir: str) -> DataFrame:
    return finance_store(spark, table_dir).read()


# ---------------------------------------------------------------- enrollment

ENROLLMENT_STORE_SCHEMA = T.StructType([
    T.StructField("unitid", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("total_enrollment", T.DoubleType()),
    T.StructField("undergrad_enrollment", T.DoubleType()),
    T.StructField("grad_enrollment", T.DoubleType()),
    # The total-level row that decides the flag: (no value, value, no flag, flag), smallest wins.
    T.StructField("total_pick", T.StructType([
        T.StructField("no_value", T.BooleanType()), T.StructField("value", T.DoubleType()),
        T.StructField("no_flag", T.BooleanType()), T.StructField("flag", T.StringType())])),
    T.StructField("bucket", T.IntegerType()),
])


def enrollment_partials(counts: DataFrame) -> DataFrame:
    """Per (unitid, year): the mergeable partial state of the wide enrollment row."""
    lines = enrollment_lines(counts)
    lvl, v, flag = F.col("effylev"), F.col("value"), F.col("flag")
    pick = F.when(lvl == 1, F.struct(v.isNull().alias("no_value"), v.alias("value"),
                                      flag.isNull().alias("no_flag"), flag.alias("flag")))
    return lines.groupBy("unitid", "year").agg(
        F.min(F.when(lvl == 1, v)).alias("total_enrollment"),
        F.min(F.when(lvl == 2, v)).alias("undergrad_enrollment"),
        F.min(F.when(lvl == 4, v)).alias("grad_enrollment"),
        F.min(pick).alias("total_pick")).withColumn("bucket", entity_bucket("unitid"))


def merge_enrollment_partials(df: DataFrame) -> DataFrame:
    """Combine partial states of the same key: every field is a minimum, so merging is order-free."""
    return df.groupBy("unitid", "year").agg(
        F.min("total_enrollment").alias("total_enrollment"),
        F.min("undergrad_enrollment").alias("undergrad_enrollment"),
        F.min("grad_enrollment").alias("grad_enrollment"),
        F.min("total_pick").alias("total_pick")).withColumn("bucket", entity_bucket("unitid"))


def enrollment_panel_from_store(store: DataFrame) -> DataFrame:
    """The wide enrollment panel: keys with at least one headcount, flag of the winning row."""
    any_value = (F.col("total_enrollment").isNotNull() | F.col("undergrad_enrollment").isNotNull()
                 | F.col("grad_enrollment").isNotNull())
    return (store.where(any_value)
                 .withColumn("xeytotlt_total", F.col("total_pick.flag"))
                 .select(*ENROLLMENT_PANEL_COLUMNS))


def ingest_enrollment(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 1, available_now: bool = True):
    """Stream enrollment lines from ``source_dir`` into the stored enrollment state at ``table_dir``."""
    stream = (spark.readStream.schema(ENROLLMENT_COUNTS_SCHEMA)
                   .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    store = enrollment_store(spark, table_dir)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        log.info("enrollment batch %d added %d entity-years", epoch_id, store.append(enrollment_partials(batch)))

    return _run(stream.writeStream.foreachBatch(upsert), available_now, max_files_per_trigger,
                f"{checkpoint_dir}/stream")


def enrollment_store(spark: SparkSession, table_dir: str) -> Store:
    return Store(spark, table_dir, ENROLLMENT_STORE_SCHEMA, merge_enrollment_partials)


def read_enrollment_store(spark: SparkSession, table_dir: str) -> DataFrame:
    return enrollment_store(spark, table_dir).read()
