"""Top-k named drivers per row from per-feature attribution columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_driver_names(values: Sequence[Column], names: Sequence[str], k: int = 3) -> list[Column]:
    """Names of the k largest signed values of a row, ties in the given feature order.

    Null values are skipped; fewer than k non-null values leave the remaining
    names null.  Runs as array expressions on the JVM.
    """
    items = F.array(*[F.struct((-v.cast("double")).alias("neg"), F.lit(i).alias("pos"),
                               F.lit(n).alias("name"))
                      for i, (v, n) in enumerate(zip(values, names))])
    ranked = F.sort_array(F.filter(items, lambda x: x["neg"].isNotNull()))
    return [F.get(ranked, i)["name"] for i in range(k)]
