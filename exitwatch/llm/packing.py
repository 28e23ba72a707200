"""Packing documents into fixed token windows with the sum-of-squares rule.

Each task keeps a level array: how many of its open windows are filled to each
level.  A document's last piece (whole windows are cut off first) goes into the
level, or a new window, that makes the sum of the squared counts smallest.  That
keeps the levels evenly used, so there is soon a window for any length, and most
documents stay whole.  When a task's input ends, its remaining open windows are
poured together and cut to full windows and, last, to powers of two, which need no
padding.

Tasks pack alone: no shuffle, and memory for the open windows only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from exitwatch.llm.bpe import SPLIT, tokenizer, tokenizer_broadcast
from exitwatch.llm.tables import read

WINDOW = 2048
#: Token that ends every document.
END = 1

Piece = tuple[object, int, np.ndarray, int]  # document, ids before it, its ids, all ids


class Packer:
    """Online packing of token arrays; ``place`` and ``finish`` return closed windows."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        #: Open windows filled to each level; level 0 stands for a new window.
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, doc: object, ids: np.ndarray) -> list[list[Piece]]:
        """Add a document; a piece is (document, ids before it, ids, all its ids)."""
        whole = len(ids) - len(ids) % self.window
        closed = [[(doc, at, ids[at:at + self.window], len(ids))] for at in range(0, whole, self.window)]
        rest = ids[whole:]
        if len(rest):
            size, levels = len(rest), self.levels
            before, behind = levels[:self.window - size + 1], levels[size:]
            # Change of the sum of squares: the level left loses a window, the one reached gains it.
            change = 2 * behind + 1
            change[-1] = 0  # a full window is closed and counts no more
            change[1:] -= 2 * before[1:] - 1
            change[1:][before[1:] == 0] = np.iinfo(np.int64).max
            at = int(change.argmin())
            held = self.open[at].pop() if at else []
            held.append((doc, whole, rest, len(ids)))
            if at:
                levels[at] -= 1
            if at + size == self.window:
                closed.append(held)
            else:
                levels[at + size] += 1
                self.open.setdefault(at + size, []).append(held)
        return closed

    def finish(self) -> list[list[Piece]]:
        """Close all open windows: full ones first, then powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held]
        self.__init__(self.window)
        left = sum(len(p[2]) for p in pieces)
        closed: list[list[Piece]] = []
        room = 0
        for doc, start, ids, total in pieces:
            at = 0
            while at < len(ids):
                if not room:
                    room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                    closed.append([])
                taken = ids[at:at + room]
                closed[-1].append((doc, start + at, taken, total))
                at, room, left = at + len(taken), room - len(taken), left - len(taken)
        return closed


@lru_cache(maxsize=2)
def _fast_tokenizer(config: str) -> tiktoken.Encoding:
    """The same vocabulary in a compiled encoder (its ids are its merge order)."""
    bpe = tokenizer(config)
    return tiktoken.Encoding(
        "documents", pat_str=SPLIT.format(L=r"\p{L}", N=r"\p{N}", other=r"[^\s\p{L}\p{N}]"),
        mergeable_ranks={t: i for i, t in bpe.token_bytes.items() if i not in bpe.special.values()},
        special_tokens=bpe.special)


def token_ids(text: str, config: str) -> np.ndarray:
    """Token ids of a text, with the end token behind them."""
    try:
        ids = _fast_tokenizer(config).encode_to_numpy(text, allowed_special="all")
    except BaseException as failure:  # the compiled splitter gives up on very long white space
        if type(failure).__name__ != "PanicException":
            raise
        ids = np.frombuffer(tokenizer(config).encode(text), "<u4")
    return np.append(ids, np.uint32(END)).astype("<u4")


def pack(docs: DataFrame, path: str | None = None, window: int = WINDOW, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns a row per piece: the document's key, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` (unique) and ``offset`` in the
    sequence.  A null text is an end token alone; repeated rows are packed each for
    itself; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    config = tokenizer_broadcast(spark, path)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, number = Packer(window), TaskContext.get().partitionId() << 40

        def rows(closed: list[list[Piece]]) -> pd.DataFrame:
            nonlocal number
            out = []
            for pieces in closed:
                offset = 0
                for doc, start, ids, total in pieces:
                    out.append((doc, start, len(ids), zlib.crc32(np.ascontiguousarray(ids)), total, number, offset))
                    offset += len(ids)
                number += 1
            return pd.DataFrame(out, columns=columns)

        for batch in batches:
            yield rows([w for doc, body in zip(batch["doc_id"], batch["text"])
                        for w in packer.place(doc, token_ids(body or "", config.value))])
        yield rows(packer.finish())

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.selectExpr(f"`{key}` AS doc_id", f"`{text}` AS text").mapInPandas(
        packed, f"doc_id {kind}, " + ", ".join(f"`{c}` long" for c in columns[1:]))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens."""
    return pack(read(spark, data_dir, "documents"))
