"""Raw input tables: declared schemas and readers that bind columns by trimmed name.

Yearly survey files drift: headers gain trailing spaces, columns move or go
missing.  Readers therefore never bind by position; each declared column is
looked up by its trimmed, case-folded name and cast to the declared type, and
a column the file lacks becomes a typed null.  The projection is a plain
``select`` over the scan, so Catalyst still prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitwatch.config import ENDOWMENT_INDICATOR, FINANCE_FLAGS, FINANCE_MEASURES


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FINANCE_FILINGS_SCHEMA = _struct(
    ("unitid", T.LongType()), ("year", T.IntegerType()),
    ("submitted_at", T.TimestampNTZType()), ("source_file", T.StringType()),
    *[(m, T.StringType()) for m in FINANCE_MEASURES],
    (ENDOWMENT_INDICATOR, T.StringType()),
    *[(x, T.StringType()) for x in FINANCE_FLAGS],
)

ENROLLMENT_COUNTS_SCHEMA = _struct(
    ("unitid", T.LongType()), ("year", T.IntegerType()), ("effylev", T.IntegerType()),
    ("efytotlt", T.StringType()), ("xeytotlt", T.StringType()),
    ("submitted_at", T.TimestampNTZType()),
)

DIRECTORY_CURRENT_SCHEMA = _struct(
    ("unitid", T.LongType()), ("instnm", T.StringType()), ("stabbr", T.StringType()),
    ("control", T.IntegerType()), ("sector", T.IntegerType()), ("closedat", T.StringType()),
    ("cyactive", T.IntegerType()), ("deathyr", T.IntegerType()), ("act", T.StringType()),
)

DIRECTORY_LEGACY_SCHEMA = _struct(
    ("unitid", T.LongType()), ("instnm", T.StringType()), ("stabbr", T.StringType()),
    ("control", T.IntegerType()), ("sector", T.IntegerType()),
)

DIRECTORY_YEARLY_SCHEMA = _struct(
    ("snapshot_year", T.IntegerType()), *[(f.name, f.dataType) for f in DIRECTORY_CURRENT_SCHEMA])

SCHEMAS = {
    "finance_filings": FINANCE_FILINGS_SCHEMA,
    "enrollment_counts": ENROLLMENT_COUNTS_SCHEMA,
    "directory_current": DIRECTORY_CURRENT_SCHEMA,
    "directory_legacy": DIRECTORY_LEGACY_SCHEMA,
    "directory_yearly": DIRECTORY_YEARLY_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by trimmed, case-folded name.

    Wanted columns the input lacks are added as typed nulls, unknown columns
    are dropped, and the declared order is restored.  Casts are lenient
    (``try_cast``): a cell that does not fit the declared type becomes null.
    """
    by_name = {}
    for name in df.columns:
        by_name.setdefault(name.strip().lower(), name)
    cols = []
    for fld in schema.fields:
        src = by_name.get(fld.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
        else:
            c = F.col(f"`{src}`")
            if df.schema[src].dataType != fld.dataType:
                c = c.try_cast(fld.dataType)
            cols.append(c.alias(fld.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``data_dir`` with its declared schema."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return conform(raw, SCHEMAS[name])


def finance_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "finance_filings")


def enrollment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrollment_counts")


def directory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_current")


def directory_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_legacy")


def directory_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_yearly")
