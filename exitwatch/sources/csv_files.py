"""Headed CSV survey files: readers for drifting yearly files.

Survey files come one per period.  Their headers drift between years (columns
move, gain trailing spaces, appear and disappear), so each file gets its own
reader and is bound to the declared schema by trimmed, case-folded name
(``exitwatch.sources.tables.conform``) before the periods are stacked by name.
A single multi-file read would bind every file by the first file's column
positions and silently swap drifted columns.

Cells are read as text; the null tokens below become nulls, and typed columns
are cast leniently (junk becomes null).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitwatch.sources.csv_records import csv_records, parsed_records
from exitwatch.sources.tables import conform

# Cells that mean "missing" in survey CSV exports (the common data-frame library defaults).
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


UTF8 = "UTF-8"          # a leading byte-order mark is dropped by the reader
LATIN1 = "ISO-8859-1"
#: UTF-8 for a file that begins with a byte-order mark, Latin-1 for any other.
BY_MARK = "by mark"


def read_csv(spark: SparkSession, path: str, encoding: str = UTF8,
             columns: Sequence[str] | None = None,
             null_tokens: Iterable[str] = NULL_TOKENS, split: bool = False) -> DataFrame:
    """Read a headed CSV file with every column as text and null tokens as null.

    ``path`` is a file or a folder of files with one header.  Quoted cells may hold line
    breaks, so each file is read by one task, unless ``split`` is set: then many tasks read
    it, which takes a file that quotes as exports do (see ``csv_records``).  ``columns``
    (matched by trimmed name) limits the read to those columns.  ``encoding`` may be
    ``BY_MARK``, which settles it by the file's first bytes.
    """
    if encoding == BY_MARK:
        first = read_csv(spark, path, LATIN1, null_tokens=()).columns[:1]
        encoding = UTF8 if first and first[0].encode(LATIN1, "replace").startswith("\ufeff".encode()) else LATIN1
    df = (spark.read.option("header", True).option("escape", '"').option("encoding", encoding)
          .option("inferSchema", False).option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(path))
    # Header cells lose a byte-order mark and surrounding spaces.
    names = [c.replace("﻿", "").strip() for c in df.columns]
    df = parsed_records(csv_records(spark, path, encoding), names) if split else df.toDF(*names)
    if columns is not None:
        wanted = {c.strip().lower() for c in columns}
        df = df.select(*[f"`{c}`" for c in names if c.lower() in wanted])
    tokens = list(null_tokens)
    return df.select(*[F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string"))
                        .otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind by name, then cast text leniently; integral keys go through a whole-number check."""
    bound = conform(df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]),
                    T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            v = F.trim(c).try_cast("double")
            whole = F.when(v == F.floor(v), v.cast(f.dataType))
            cols.append(F.coalesce(F.trim(c).try_cast(f.dataType), whole).alias(f.name))
        else:
            cols.append(F.trim(c).try_cast(f.dataType).alias(f.name))
    return bound.select(*cols)


def read_period_files(spark: SparkSession, manifest: Mapping[int, str], schema: T.StructType,
                      period_col: str = "year", encoding: str = UTF8,
                      null_tokens: Iterable[str] = NULL_TOKENS, split: bool = False) -> DataFrame:
    """One reader per period file; each row stamped with its period; periods stacked by name.

    ``schema`` declares the wanted columns (without ``period_col``); absent ones are null.
    ``split`` lets many tasks read one file, as in ``read_csv``.
    """
    wanted = T.StructType([f for f in schema.fields if f.name != period_col])
    frames = []
    for period, path in sorted(manifest.items()):
        typed = _typed(read_csv(spark, path, encoding, null_tokens=null_tokens, split=split), wanted)
        frames.append(typed.withColumn(period_col, F.lit(int(period)).cast("int")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    order = [f.name for f in schema.fields]
    return out.select(*order) if period_col in order else out.select(period_col, *wanted.fieldNames())


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = UTF8,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One headed CSV file bound to ``schema`` by trimmed name."""
    return _typed(read_csv(spark, path, encoding, columns), schema)
