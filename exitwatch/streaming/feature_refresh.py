"""Keep the finance look-back features current while filings arrive as a stream.

Each micro-batch is first added to the stored finance panel (latest
submission wins).  A filing can only change features of its own entity: the
look-back windows, the exit year (from the entity's last filing) and cohort
membership are all entity-local, given the fixed directory.  So per batch the
features of the touched entities are recomputed from their stored history, and only
rows that differ from the stored ones are added, as a newer revision; a row that left the
cohort gets a revision that marks it as gone.  All other rows stay as they were.
After the whole stream, the table equals the batch features over all rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitwatch.config import DEFAULT_PANEL, FINANCE_FEATURES, PanelParams
from exitwatch.operators.latest import latest_per_key
from exitwatch.plans import features, panels
from exitwatch.sources.tables import FINANCE_FILINGS_SCHEMA
from exitwatch.streaming.ingest import finance_panel_from_store, finance_store
from exitwatch.streaming.store import Store, entity_bucket

log = logging.getLogger("exitwatch")

FEATURE_SCHEMA = T.StructType(
    [T.StructField("unitid", T.LongType()), T.StructField("as_of_year", T.IntegerType())]
    + [T.StructField(f, T.DoubleType()) for f in FINANCE_FEATURES]
    + [T.StructField("revision", T.LongType()), T.StructField("gone", T.BooleanType()),
       T.StructField("bucket", T.IntegerType())])
FEATURE_COLUMNS = ("unitid", "as_of_year", *FINANCE_FEATURES)


def _newest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["unitid", "as_of_year"], "revision")


def feature_store(spark: SparkSession, table_dir: str) -> Store:
    return Store(spark, table_dir, FEATURE_SCHEMA, _newest)


def entity_features(store: DataFrame, current: DataFrame, params: PanelParams = DEFAULT_PANEL) -> DataFrame:
    """Finance features of every cohort row of the entities present in ``store``."""
    model_ready = panels.model_ready_panel(finance_panel_from_store(store))
    return features.cohort_finance(model_ready, current, params).drop("label")


def changed_rows(fresh: DataFrame, stored: DataFrame, revision: int) -> DataFrame:
    """Rows to add so that ``stored`` (in ``FEATURE_SCHEMA``) becomes ``fresh``, keys that vanished included."""
    values = F.struct(*FINANCE_FEATURES)
    new = fresh.select("unitid", "as_of_year", values.alias("new"))
    old = stored.where(~F.col("gone")).select("unitid", "as_of_year", values.alias("old"))
    return (new.join(old, ["unitid", "as_of_year"], "full").where(~F.col("new").eqNullSafe(F.col("old")))
            .select("unitid", "as_of_year", "new.*", F.lit(revision).cast("long").alias("revision"),
                    F.col("new").isNull().alias("gone"), entity_bucket("unitid").alias("bucket")))


def refresh_features(spark: SparkSession, source_dir: str, current: DataFrame, store_dir: str,
                     table_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                     available_now: bool = True, params: PanelParams = DEFAULT_PANEL):
    """Stream filings from ``source_dir``; maintain the finance panel and the feature table."""
    stream = (spark.readStream.schema(FINANCE_FILINGS_SCHEMA)
                   .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))

    filings, table = finance_store(spark, store_dir), feature_store(spark, table_dir)

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        keyed = batch.where(F.col("unitid").isNotNull() & F.col("year").isNotNull())
        filings.append(keyed)
        touched = keyed.select("unitid").distinct()
        fresh = entity_features(filings.read(touched), current, params)
        added = table.append(changed_rows(fresh, table.read(touched), table.version()[0] + 1))
        log.info("feature batch %d changed %d feature rows", epoch_id, added)

    q = (stream.writeStream.foreachBatch(refresh)
         .option("checkpointLocation", f"{checkpoint_dir}/stream"))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_features(spark: SparkSession, table_dir: str) -> DataFrame:
    return feature_store(spark, table_dir).read().where(~F.col("gone")).select(*FEATURE_COLUMNS)
