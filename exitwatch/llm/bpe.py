"""Byte-level BPE encoding and decoding of whole texts.

A text is cut at special tokens and then into words by the tokenizer's split
pattern.  Inside a word a segment tree holds the merge rank of every adjacent pair
of symbols: its root names the leftmost pair of lowest rank, and each merge updates
two leaves, until no pair can merge.  A word of n bytes takes n log n steps however
long it is, so an unbroken text of megabytes is no special case.  Words repeat, so
each Python worker keeps the ids of recent ones.

Token ids travel as packed little-endian unsigned 32-bit integers (``ids``), four
bytes each, which Spark can store, measure and hash without unpacking.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.llm.tables import prepare_workers, read, tokenizer_file


#: Words whose ids a worker keeps; beyond that, those not met lately go (about 60 MB for each half).
KEPT_WORDS = 500_000
#: Words: contractions, letters, digits and other symbols with a leading space, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?{other}+|\s+(?!\S)|\s+"
_NO_PAIR = 1 << 62


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe(dict):
    """An encoder and decoder for one tokenizer file; as a dict, the packed ids of words."""

    def __init__(self, config: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        spec = json.loads(config)
        model, alphabet = spec["model"], byte_alphabet()
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.special = special
        self.special_cut = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(special, key=len, reverse=True)) + ")") if special else None
        self.token_bytes = {i: bytes(map(alphabet.__getitem__, t)) for t, i in vocab.items()
                            if t not in special} | {i: t.encode() for t, i in special.items()}
        self.first_ids = [0] * 256
        for char, byte in alphabet.items():
            self.first_ids[byte] = vocab[char]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank << 32, vocab[left + right])
        self.words = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", other=r"[^\s\p{L}\p{N}]"))
        self._reclassify(config)

    def _reclassify(self, config: str) -> None:
        """Follow the tokenizer library where its Unicode tables are older than ours.

        Letters and digits that the library does not know as such are symbols to it;
        only texts that hold one are split by the slower pattern.
        """
        from tokenizers import Tokenizer

        split = Tokenizer.from_str(config).pre_tokenizer.pre_tokenize_str
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        unknown = ""
        for kind, known in ((r"\p{L}", "a"), (r"\p{N}", "1")):
            probe = " ".join(known + c for c in regex.findall(kind, every) if c not in "a1")
            unknown += "".join(probe[i:j] for _, (i, j) in split(probe) if probe[i:j].lstrip()[0] != known)
        unknown = _ranges(unknown)
        self.unknown = re.compile(f"[{unknown}]") if unknown else None
        # One range is searched much faster than many; most texts stay below the first.
        self.far = re.compile(f"[{unknown[:10]}-\U0010ffff]") if unknown else None
        self.words_apart = regex.compile(SPLIT.format(
            L=rf"[\p{{L}}--[{unknown}]]", N=rf"[\p{{N}}--[{unknown}]]",
            other=rf"[[^\s\p{{L}}\p{{N}}]||[{unknown}]]"), regex.V1) if unknown else self.words

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids = [self.first_ids[b] for b in word]
        n = len(ids)
        if n < 2:
            return ids
        merges = self.merges.get
        leaves = 1 << (n - 1).bit_length()
        # A node holds rank and position of the best pair below it; ranks weigh more.
        tree = [_NO_PAIR] * (2 * leaves)
        for i in range(n - 1):
            pair = merges((ids[i], ids[i + 1]))
            if pair:
                tree[leaves + i] = pair[0] | i
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != _NO_PAIR:
            i = tree[1] & 0xFFFFFFFF
            j, h = after[i], before[i]
            left = ids[i] = merges((ids[i], ids[j]))[1]
            ids[j] = -1
            tree[leaves + j] = tree[leaves + i] = _NO_PAIR
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                pair = merges((left, ids[k]))
                if pair:
                    tree[leaves + i] = pair[0] | i
            if h >= 0:
                pair = merges((ids[h], left))
                tree[leaves + h] = pair[0] | h if pair else _NO_PAIR
            for node in (leaves + i, leaves + j, leaves + h if h >= 0 else 1):
                node >>= 1
                while node:
                    a, b = tree[2 * node], tree[2 * node + 1]
                    if b < a:
                        a = b
                    if tree[node] == a:
                        break
                    tree[node] = a
                    node >>= 1
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        if 2 * len(self) >= KEPT_WORDS:
            self.earlier = dict(self)
            self.clear()
        packed = self[word] = self.earlier.pop(word, None) or pack(self.merge(word.encode()))
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of a text; special tokens in it become their own ids."""
        if self.special_cut and self.special_cut.search(text):
            return b"".join(pack([self.special[part]]) if part in self.special else self._ordinary(part)
                            for part in self.special_cut.split(text))
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        apart = self.unknown and not text.isascii() and self.far.search(text) and self.unknown.search(text)
        return b"".join(map(self.__getitem__, (self.words_apart if apart else self.words).findall(text)))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, unpack(packed))).decode("utf-8", "replace")


def _ranges(chars: str) -> str:
    """Characters as the ranges of a regex class."""
    codes = sorted(set(map(ord, chars)))
    starts = [c for i, c in enumerate(codes) if not i or codes[i - 1] != c - 1]
    ends = [c for i, c in enumerate(codes) if i + 1 == len(codes) or codes[i + 1] != c + 1]
    return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in zip(starts, ends))


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def unpack(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@lru_cache(maxsize=2)
def tokenizer(config: str) -> ByteBpe:
    """The encoder of a tokenizer file's text, built once per Python worker."""
    return ByteBpe(config)


def tokenizer_broadcast(spark: SparkSession, path: str | None):
    """A tokenizer file's text, sent once to every executor (its size is the vocabulary's)."""
    prepare_workers(spark)
    with open(path or tokenizer_file(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, spark: SparkSession, path: str | None = None) -> Column:
    """Packed token ids of a text column; a null text has none."""
    config = tokenizer_broadcast(spark, path)

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(config.value)
        for batch in texts:
            yield pd.Series([bpe.encode(t) if t else b"" for t in batch], dtype=object)

    return ids(text)


def decode(ids: Column, spark: SparkSession, path: str | None = None) -> Column:
    """The texts of packed token ids; null ids give an empty text."""
    config = tokenizer_broadcast(spark, path)

    @F.pandas_udf("string")
    def texts(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(config.value)
        for batch in packed:
            yield pd.Series([bpe.decode(i) if i else "" for i in batch], dtype=object)

    return texts(ids)


def round_trip(text: Column, spark: SparkSession, path: str | None = None) -> Column:
    """``ids`` of a text column and the text they ``decoded`` to, from one Python worker."""
    config = tokenizer_broadcast(spark, path)

    @F.pandas_udf("ids binary, decoded string")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(config.value)
        for batch in texts:
            ids = [bpe.encode(t) if t else b"" for t in batch]
            yield pd.DataFrame({"ids": ids, "decoded": map(bpe.decode, ids)}, dtype=object)

    return coded(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole document encoded and decoded: token count and digests of ids and text."""
    coded = read(spark, data_dir, "documents").select("doc_id", round_trip(F.col("text"), spark).alias("coded"))
    return coded.select(
        "doc_id", F.floor(F.octet_length("coded.ids") / 4).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))
