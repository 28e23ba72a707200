"""Keyed tables that take late rows by appending them.

Rewriting what a batch touches costs as much as the table when late rows are spread over
it.  A ``Store`` only appends: each batch becomes one part, sorted by a hash bucket of the
entity, and a read combines the parts into one row per key.  ``combine`` must not depend
on the order or repetition of rows, so a batch that is applied again changes nothing.

A version file lists the parts that count and is written last, so readers never see half
a batch.  When parts become many, the newest are merged, back to the first that is larger
than all newer ones together; a row is therefore rewritten about once per doubling of the
table.  One job writes to a store at a time; a second one fails when it wants to publish
the same version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitwatch.sources.workspace import file_system

BUCKETS = 32
#: Parts a read combines before the newest are merged.
MOST_PARTS = 16


def entity_bucket(key: str = "unitid", buckets: int = BUCKETS) -> Column:
    """Stable hash bucket of an entity key; the parts are sorted by it."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class Store:
    """A keyed table at ``path``; ``schema`` includes the ``bucket`` and the ``key`` column."""

    spark: SparkSession
    path: str
    schema: T.StructType
    combine: Callable[[DataFrame], DataFrame]
    key: str = "unitid"

    def version(self) -> tuple[int, list[dict]]:
        """The newest version number (0: none) and its parts, oldest first, with their row counts."""
        fs, folder = file_system(self.spark, f"{self.path}/_versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        newest = max((int(n) for n in names if n.isdigit()), default=0)
        if not newest:
            return 0, []
        text = self.spark.read.text(f"{self.path}/_versions/{newest}", wholetext=True).first()[0]
        return newest, json.loads(text)

    def _publish(self, number: int, parts: list[dict]) -> None:
        fs, draft = file_system(self.spark, f"{self.path}/_versions/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(parts).encode()))
        out.close()
        final = file_system(self.spark, f"{self.path}/_versions/{number}")[1]
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"version {number} of {self.path} was written by another job")

    def _rows(self, parts: Sequence[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p['name']}" for p in parts])

    def _written(self, rows: DataFrame) -> dict:
        name = f"part-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).orderBy("bucket", self.key).write.parquet(f"{self.path}/{name}")
        return {"name": name, "rows": self._rows([{"name": name}]).count()}

    def read(self, entities: DataFrame | None = None) -> DataFrame:
        """One row per key; with ``entities``, only theirs, skipping the other buckets' row groups."""
        rows = self._rows(self.version()[1])
        if entities is not None:
            wanted = entities.select(self.key).distinct()
            # At most BUCKETS values.
            buckets = [r[0] for r in wanted.select(entity_bucket(self.key)).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(buckets)).join(wanted, self.key, "left_semi")
        return self.combine(rows).select(*self.schema.fieldNames())

    def append(self, rows: DataFrame) -> int:
        """Add a batch and return how many rows it wrote, apart from merging older parts."""
        number, parts = self.version()
        new = self._written(self.combine(rows))
        if not new["rows"]:
            return 0
        parts = [*parts, new]
        self._publish(number + 1, parts)
        if len(parts) > MOST_PARTS:
            self._merge_newest(number + 2, parts)
        return new["rows"]

    def _merge_newest(self, number: int, parts: list[dict]) -> None:
        first, total = len(parts) - 1, parts[-1]["rows"]
        while first and parts[first - 1]["rows"] <= total:
            first -= 1
            total += parts[first]["rows"]
        if first < len(parts) - 1:
            self._publish(number, [*parts[:first], self._written(self.combine(self._rows(parts[first:])))])

    def superseded(self) -> list[str]:
        """Folders no longer part of the table; delete them once no reader that began earlier is left."""
        live = {p["name"] for p in self.version()[1]}
        fs, folder = file_system(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(f"{self.path}/{n}" for n in names if n.startswith("part-") and n not in live)
