"""Records of large CSV files whose quoted cells hold line breaks, read by many tasks.

A line break ends a record only outside quotes.  Whether a part of a file begins inside
quotes follows from the number of quotes before it, so the parts' counts (one small row
for each part that Spark reads as a task) are all that the tasks have to know of one
another.  Records that cross from one part to the next are put together at the end.

This holds for files that quote every cell with a quote in it and double that quote, as
exports do.  A file with an odd number of quotes is refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.sources.workspace import ship_package

#: A whole record, the end of one that began in an earlier part, and the beginning of one that goes on.
WHOLE, END, BEGIN = 0, 1, 2


def open_parts(counts: list[tuple[str, int, int]]) -> dict[tuple[str, int], bool]:
    """Which parts (file and first byte, with their number of quotes) begin inside quotes."""
    inside, quotes, last = {}, 0, None
    for file, start, n in sorted(counts):
        if file != last and quotes % 2:
            raise ValueError(f"{last} has an odd number of quotes")
        quotes, last = (0 if file != last else quotes), file
        inside[file, start] = quotes % 2 == 1
        quotes += n
    if quotes % 2:
        raise ValueError(f"{last} has an odd number of quotes")
    return inside


def joined_lines(lines: list[str], inside: bool) -> tuple[list[str], list[str], bool]:
    """Records that end in some lines, the lines of one that does not, and whether they end inside quotes."""
    odd = np.fromiter((line.count('"') & 1 for line in lines), np.int64, len(lines))
    ends = np.flatnonzero((inside + np.cumsum(odd)) % 2 == 0) + 1
    if len(ends) == len(lines):
        return lines, [], False
    begins = [0, *ends.tolist()]
    return (["\n".join(lines[a:b]) for a, b in zip(begins, begins[1:])], lines[begins[-1]:], begins[-1] < len(lines))


def _records(inside: dict[tuple[str, int], bool]):
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, first = None, [], WHOLE

        def rows(kind: int, records: list[str]) -> pd.DataFrame:
            return pd.DataFrame({"file": part[0], "start": part[1], "kind": np.int32(kind), "record": records})

        for batch in batches:
            changes = np.flatnonzero((batch["file"] != batch["file"].shift()) | (batch["start"] != batch["start"].shift()))
            for a, b in zip(changes, [*changes[1:], len(batch)]):
                here = (batch["file"].iloc[a], int(batch["start"].iloc[a]))
                if here != part:
                    if held:
                        yield rows(BEGIN if first == WHOLE else END, ["\n".join(held)])
                    part, held, first = here, [], END if inside[here] else WHOLE
                lines = held + batch["line"].iloc[a:b].tolist()
                done, held, _ = joined_lines(lines, first == END)
                if done and first == END:
                    yield rows(END, done[:1])
                    done, first = done[1:], WHOLE
                if done:
                    yield rows(WHOLE, done)
        if held:
            yield rows(BEGIN if first == WHOLE else END, ["\n".join(held)])

    return records


def _crossing(parts: pd.DataFrame) -> pd.DataFrame:
    """Whole records from the pieces of one file, at most two for each of its parts."""
    out, held = [], []
    for piece in parts.sort_values(["start", "kind"])["record"]:
        held.append(piece)
        if sum(p.count('"') for p in held) % 2 == 0:
            out.append("\n".join(held))
            held = []
    return pd.DataFrame({"file": parts["file"].iloc[0], "record": out})


def csv_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Every record of the CSV file or folder ``path`` as text: ``file`` and ``record``.

    Lines end in a line feed, with or without a carriage return before it.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    quotes = F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("n")
    inside = open_parts([tuple(r) for r in lines.groupBy("file", "start").agg(quotes).collect()])
    found = lines.mapInPandas(_records(inside), "file string, start long, kind int, record string")
    whole = found.filter(F.col("kind") == WHOLE).select("file", "record")
    if any(inside.values()):
        pieces = found.filter(F.col("kind") != WHOLE)
        whole = whole.unionByName(pieces.groupBy("file").applyInPandas(_crossing, "file string, record string"))
    return whole.withColumn("record", F.regexp_replace("record", "\r$", ""))


def parsed_records(records: DataFrame, names: list[str]) -> DataFrame:
    """The cells of headed files' records as text columns ``names``; header and empty lines are left out."""
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    cells = records.filter("record != ''").select(F.from_csv("record", schema, {"escape": '"'}).alias("cells"))
    header = F.lit(True)
    for i, name in enumerate(names):
        header &= F.trim(F.replace(F.coalesce(F.col(f"cells.c{i}"), F.lit("")), F.lit("﻿"), F.lit(""))) == name
    return cells.filter(~header).select("cells.*").toDF(*names)
