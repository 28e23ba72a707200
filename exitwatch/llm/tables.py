"""Readers of the text tables, and the folder of the tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from exitwatch.sources.workspace import ship_package

#: Whole texts that go to a Python worker at once; bounds its memory where texts are long.
BATCH_ROWS = 1_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``, through Spark's own reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers, and keep their batches of texts small."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))
