"""Removal of strings that occur more than once in a corpus, with maximal repeats from suffix arrays.

Texts are sequences of symbols: bytes, or words and punctuation marks.  Every window of 400 bytes has an
anchor, the gram in it with the least hash.  Equal windows have it at the same place,
so neighbouring windows are cut into blocks at fixed distances from their anchor, and
equal windows lie in blocks with the same core (the symbols that all windows of a block
contain).  Documents are dealt into chunks of some megabytes, which learn about the
rest of the corpus in two steps:

1. A chunk sends the hashes of its blocks, each at most twice, to the buckets that own
   their cores.  It learns which cores occur nowhere else (most text ends here), which
   blocks occur again as a whole, and which share a core with a different block.
2. Of the last kind one sample each is compared.  The core, which all of a group have in
   common, counts as one symbol; the few symbols around it go into an enhanced suffix
   array, whose common-prefix interval tree gives the maximal repeats.

A passage that very many documents quote is one block per chunk in the first step, and
in the second some 200 bytes for each of its different surroundings.  Texts are shuffled
once; the three passes over the chunks share that shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitwatch.llm.rolling import Sums, mixed
from exitwatch.llm.suffix_array import repeats, sliding_least
from exitwatch.llm.tables import prepare_workers, read

#: Bytes of the shortest repeat that is removed.
WINDOW = 400
#: Symbols of the grams that anchor windows, where windows are that long.
GRAM = 8
#: Bytes of text in a chunk, and about how many have their blocks in one bucket.
CHUNK_BYTES, BUCKET_BYTES = 4 << 20, 64 << 20
#: Symbols hashed at once.
STEP = 1 << 18
#: Bytes of a word that fit in one symbol; longer words are several.
WORD_PART = 7

_SPACE = re.compile(rb"[\t-\r ]")
#: 0 for white space, 1 for the bytes of words, 2 for other characters, which are symbols of their own.
_KINDS = np.array([0 if b in b"\t\n\v\f\r " else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_REPEATED, _SAMPLE = 1, 2


class Symbols:
    """The symbols of some texts, one behind the other, and where they stand in the bytes of the text."""

    def __init__(self, raws: list[bytes], words: bool):
        self.raws, self.words = raws, words
        if not words:
            self.values = np.frombuffer(b"".join(raws), np.uint8)
            self.ends = np.cumsum([len(r) for r in raws], dtype=np.int64)
            return
        raw = b" ".join(raws)
        begins, stops, values, at = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
        while at < len(raw):
            space = _SPACE.search(raw, at + STEP)  # so that no word is cut
            end = space.start() if space else len(raw)
            found = self._parts(np.frombuffer(raw, np.uint8, end - at, at))
            begins.append(found[0] + at)
            stops.append(found[1] + at)
            values.append(found[2])
            at = end
        self.begins, self.stops, self.values = map(np.concatenate, (begins, stops, values))
        self.texts = np.cumsum([0, *(len(r) + 1 for r in raws)])
        self.ends = np.searchsorted(self.begins, self.texts[1:])

    @staticmethod
    def _parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and value (bytes and length) of each word, part of a longer one, or other character."""
        kind = np.append(_KINDS[data], 0)
        place = np.arange(len(kind), dtype=np.int32)
        new = (kind == 2) | (kind == 1) & (np.r_[0, kind[:-1]] != 1)
        new |= (kind == 1) & ((place - np.maximum.accumulate(np.where(new, place, 0))) % WORD_PART == 0)
        begins, stops = np.flatnonzero(new), np.flatnonzero((kind[:-1] > 0) & (new[1:] | (kind[1:] == 0))) + 1
        values = (stops - begins).astype(np.uint64) << np.uint64(56)
        for i in range(WORD_PART):
            here = np.flatnonzero(stops - begins > i)
            values[here] |= data[begins[here] + i].astype(np.uint64) << np.uint64(8 * i)
        return begins, stops, values

    def runs(self, gone: np.ndarray) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
        """Each text with the byte ranges of its marked symbols."""
        first = 0
        for i, (raw, end) in enumerate(zip(self.raws, self.ends.tolist())):
            edges = np.flatnonzero(np.diff(gone[first:end], prepend=False, append=False))
            a, b = edges[::2], edges[1::2]
            if self.words:
                a, b = self.begins[a + first] - self.texts[i], self.stops[b + first - 1] - self.texts[i]
            yield raw, list(zip(a.tolist(), b.tolist()))
            first = end


class Blocks:
    """Blocks of the windows of some texts, with the hashes of their cores and of their whole content."""

    def __init__(self, texts: Symbols, window: int):
        self.window, self.step, gram = window, max(1, window // 4), min(GRAM, window)
        values, inside = texts.values, np.ones(len(texts.values), bool)
        begin = 0
        for end in texts.ends.tolist():
            inside[max(begin, end - window + 1):end] = False
            begin = end
        found = [np.empty((5, 0), np.uint64)]
        low = np.uint64(0xFFFFFFFF)
        for at in range(0, len(values), STEP):
            starts = np.flatnonzero(inside[at:at + STEP])
            if not len(starts):
                continue
            sums = Sums(mixed(values[at:at + STEP + window - 1].astype(np.uint64) + np.uint64(1)))
            places = np.arange(len(sums.sums) - gram)
            ranks = mixed(sums.spans(places, places + gram)) & ~low | places.astype(np.uint64)
            anchors = (sliding_least(ranks, window - gram + 1) & low)[starts].astype(np.int64)
            steps = (anchors - starts) // self.step
            new = (np.diff(starts) != 1) | (np.diff(anchors) != 0) | (np.diff(steps) != 0)
            first = np.flatnonzero(np.r_[True, new])
            begins, lasts = starts[first], starts[np.r_[first[1:], len(starts)] - 1]
            cores = (anchors - steps * self.step)[first]
            found.append(np.stack([
                (begins + at).astype(np.uint64), (lasts + at).astype(np.uint64), (cores + at).astype(np.uint64),
                mixed(sums.spans(cores, cores + window - self.step + 1)),
                mixed(sums.spans(begins, lasts + window) + (lasts - begins).astype(np.uint64))]))
        table = np.concatenate(found, axis=1)
        #: First and last window, and where the core begins.
        self.first, self.last, self.at = table[:3].astype(np.int64)
        self.core, self.content = table[3], table[4]
        self.order = np.lexsort((self.content, self.core))
        self.new = _new(self.core[self.order], self.content[self.order])

    def codes(self, answers: list[bytes]) -> np.ndarray:
        """What the buckets say about each block."""
        out = np.zeros(len(self.core), np.uint8)
        if answers:
            out[self.order] = np.frombuffer(b"".join(answers), np.uint8)[np.cumsum(self.new) - 1]
        return out


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    return np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)][:len(columns[0])]


def questions(blocks: Blocks, span: int) -> tuple[list[int], list[bytes], list[bytes]]:
    """Cores and contents for each bucket of ``span`` cores, sorted; blocks found twice or more go twice."""
    order = blocks.order[blocks.new | np.r_[False, blocks.new[:-1]][:len(blocks.new)]]
    core, content = blocks.core[order], blocks.content[order]
    buckets = core // np.uint64(span)
    cuts = np.r_[np.flatnonzero(_new(buckets)), len(core)].tolist()
    parts = list(zip(cuts, cuts[1:]))
    return ([int(buckets[a]) for a, _ in parts], [core[a:b].tobytes() for a, b in parts],
            [content[a:b].tobytes() for a, b in parts])


def compared(cores: list[bytes], contents: list[bytes]) -> list[bytes]:
    """For each chunk's different blocks: repeated as a whole, and to be sent as the sample of its content."""
    sizes = [len(c) // 8 for c in cores]
    core, content = (np.frombuffer(b"".join(c), np.uint64) for c in (cores, contents))
    chunk = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((content, core))  # stable: the first chunk comes first
    new_core, new = _new(core[order]), _new(core[order], content[order])
    own = np.cumsum(new) - 1
    group = np.cumsum(new_core)[new] - 1
    contested = (np.bincount(group) > 1)[group][own]
    codes = np.empty(len(core), np.uint8)
    codes[order] = _REPEATED * (np.bincount(own) > 1)[own] + _SAMPLE * (contested & new)
    kept = codes[_new(chunk, core, content)]
    ends = np.cumsum([0, *np.bincount(chunk[_new(chunk, core, content)], minlength=len(sizes))])
    return [kept[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def _maximal(window: int):
    step = max(1, window // 4)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [p for pair in zip(rows["before"], rows["after"]) for p in pair]
        sizes = np.array([len(p) for p in parts], np.int64) // 8
        flat = np.frombuffer(b"".join(parts), np.uint64)
        core = rows["core"].to_numpy(np.int64).view(np.uint64) | np.uint64(1 << 63)
        values = np.insert(flat, np.cumsum(sizes)[::2], core)
        hits = np.array(list(repeats(values, sizes[::2] + sizes[1::2] + 1, step)), np.int64).reshape(-1, 4)
        hits = hits[rows["open"].to_numpy(bool)[hits[:, 1]]]
        return rows[["chunk", "core", "content"]].iloc[hits[:, 1]].assign(first=hits[:, 2], last=hits[:, 3] - step)

    def maximal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Repeats among the blocks of each core; the input is sorted by core."""
        held: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch):
                held.append(batch)
                if batch["core"].iloc[-1] != held[0]["core"].iloc[0]:
                    rows = pd.concat(held)
                    whole = int(np.searchsorted(rows["core"], rows["core"].iloc[-1]))
                    yield found(rows.iloc[:whole])
                    held = [rows.iloc[whole:]]
        if held:
            yield found(pd.concat(held))

    return maximal


def kept_bytes(raw: bytes, runs: list[tuple[int, int]], least_words: int) -> tuple[int, int, int, bytes]:
    """Length, removed bytes and runs, and the rest; runs of fewer words than wanted stay unless they are long."""
    runs = [(a, b) for a, b in runs if b - a >= WINDOW or len(raw[a:b].split()) >= least_words]
    edges = [0, *(at for run in runs for at in run), len(raw)]
    return (len(raw), sum(b - a for a, b in runs), len(runs),
            b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))


def cut_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text", words: bool = False,
                least_words: int = 0) -> DataFrame:
    """Remove every symbol that lies in a string of ``window`` symbols found more than once.

    Symbols are bytes or, with ``words``, words and punctuation marks (long words count as several).
    Strings are judged on the texts as given, overlaps and repeats inside one text
    included, and never cross texts.  Runs of fewer than ``least_words`` words stay,
    unless they have ``WINDOW`` bytes.

    Returns one row per row of the input: ``row`` (a struct of all its columns, so that no
    name can clash), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes).  A null text counts as empty; ids may be null or
    repeated; an empty table gives no rows.
    """
    prepare_workers(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(f"`{text}`"))).first()[0] or 0
    span = (1 << 64) // (1 + size // BUCKET_BYTES) - 1
    chunks = docs.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(f"`{key}`", f"`{text}`"),
                                                            F.lit(1 + size // CHUNK_BYTES)).alias("chunk"))

    def ordered(rows: pa.Table) -> tuple[pa.Table, Symbols]:
        """A chunk's rows in the order of their texts: blocks must be the same in every pass."""
        raws = pc.fill_null(rows["row"].combine_chunks().field(text), "").cast(pa.binary()).to_pylist()
        order = sorted(range(len(raws)), key=raws.__getitem__)
        return rows.take(order), Symbols([raws[i] for i in order], words)

    def codes(blocks: Blocks, answers: pa.Table) -> np.ndarray:
        told = answers.filter(pc.is_valid(answers["bucket"])).sort_by("bucket")
        return blocks.codes(told["codes"].to_pylist())

    def ask(rows: pa.Table) -> pa.Table:
        buckets, cores, contents = questions(Blocks(ordered(rows)[1], window), span)
        chunk = pa.array([rows["chunk"][0].as_py()] * len(buckets), pa.int64())
        return pa.table({"chunk": chunk, "bucket": pa.array(buckets, pa.int64()), "cores": pa.array(cores, pa.binary()),
                         "contents": pa.array(contents, pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        found = compared(asked["cores"].to_pylist(), asked["contents"].to_pylist())
        return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "codes": pa.array(found, pa.binary())})

    def samples(rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, texts = ordered(rows)
        blocks = Blocks(texts, window)
        told = codes(blocks, answers)
        chosen = blocks.order[blocks.new]
        chosen = chosen[told[chosen] & _SAMPLE > 0]
        after = blocks.at[chosen] + window - blocks.step + 1

        def content(begins: np.ndarray, ends: np.ndarray) -> pa.Array:
            return pa.array([texts.values[a:b].astype(np.uint64).tobytes() for a, b in zip(begins, ends)], pa.binary())

        return pa.table({"chunk": pa.array(np.full(len(chosen), rows["chunk"][0].as_py()), pa.int64()),
                         "core": blocks.core[chosen].view(np.int64), "content": blocks.content[chosen].view(np.int64),
                         "open": told[chosen] & _REPEATED == 0,
                         "before": content(blocks.first[chosen], blocks.at[chosen]),
                         "after": content(after, blocks.last[chosen] + window)})

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows, texts = ordered(rows)
        blocks = Blocks(texts, window)
        whole = codes(blocks, answers) & _REPEATED > 0
        parts = answers.filter(pc.is_valid(answers["core"]))
        # A block that is repeated in part is the only one with its content.
        by_content = np.argsort(blocks.content)
        wanted = parts["content"].to_numpy().astype(np.int64).view(np.uint64)
        at = blocks.first[by_content[np.searchsorted(blocks.content[by_content], wanted)]]
        depth = np.zeros(len(texts.values) + 1, np.int32)
        np.add.at(depth, np.r_[blocks.first[whole], at + parts["first"].to_numpy()], 1)
        np.subtract.at(depth, np.r_[blocks.last[whole], at + parts["last"].to_numpy()] + window, 1)
        gone = np.cumsum(depth[:-1], dtype=np.int32) > 0
        out = [kept_bytes(raw, runs, least_words) for raw, runs in texts.runs(gone)]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table([rows["row"], *(pa.array(c, kind) for c, kind in zip(zip(*out), kinds))],
                        ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    by_chunk = chunks.groupBy("chunk")
    told = (by_chunk.applyInArrow(ask, "chunk long, bucket long, cores binary, contents binary")
            .groupBy("bucket").applyInArrow(answer, "chunk long, bucket long, codes binary"))
    partly = (by_chunk.cogroup(told.groupBy("chunk")).applyInArrow(
        samples, "chunk long, core long, content long, open boolean, before binary, after binary")
        .repartition("core").sortWithinPartitions("core")
        .mapInPandas(_maximal(window), "chunk long, core long, content long, first long, last long"))
    results = T.StructType([T.StructField("row", docs.schema), T.StructField("n_bytes", T.LongType()),
                            T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                            T.StructField("kept", T.BinaryType())])
    return by_chunk.cogroup(told.unionByName(partly, allowMissingColumns=True).groupBy("chunk")).applyInArrow(cut, results)


def readable(kept: Column) -> Column:
    """Remaining bytes as text, without the parts of characters that a cut left behind."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda raw: raw.decode("utf-8", "ignore"), na_action="ignore")

    return F.pandas_udf(decode, "string")(kept)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of what is left."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans",
                                    F.sha2("kept", 256).alias("kept_sha256"))
