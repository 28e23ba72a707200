"""Writing job tables and small run reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from exitwatch.sources.workspace import table_path

log = logging.getLogger("exitwatch")


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back.

    ``partition_by`` lays the table out in folders per value (readers then prune
    by it); ``sort_by`` writes a globally sorted table.  The table goes to
    ``path``, or to a new folder under the shared folder of the session.
    """
    spark = df.sparkSession
    target = path or table_path(spark, name)
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    elif partition_by:
        # Group rows by output folder and let adaptive execution size the write tasks:
        # a large folder is split, small ones are merged, so files stay of a sensible size.
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    log.info("wrote table %s to %s", name, target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def report(title: str, summary: DataFrame) -> list[dict]:
    """Log a summary table and return its rows; pass aggregates only (a row per year or signal)."""
    rows = [r.asDict() for r in summary.collect()]
    log.info("%s: %s", title, rows)
    return rows


def write_csv_report(df: DataFrame, name: str, order_by: Sequence[str] = ("rank",),
                     path: str | None = None) -> DataFrame:
    """Write a ranked report as headed CSV files whose names follow ``order_by``.

    Sort and write are distributed: each part file holds one slice of the ranking.
    Returns the report from a Parquet table of its own, so that empty cells and line
    breaks, which CSV does not keep apart, are as they were.
    """
    spark = df.sparkSession
    target = path or table_path(spark, name)
    table = write_table(df, name, sort_by=order_by)
    (table.orderBy(*order_by).write.mode("overwrite")
       .option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(target))
    log.info("wrote report %s to %s", name, target)
    return table
