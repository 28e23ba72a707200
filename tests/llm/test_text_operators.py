"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import string
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from exitwatch.llm import bpe, license_scan, packing, quality, secret_scan, simhash, slot_shards, substring_dedup, suffix_array
from exitwatch.llm.tables import tokenizer_file

PROSE = "".join(chr(97 + (i * i * 7 + i // 3) % 26) + " " * (i % 5 == 4) for i in range(3000))
#: Null, empty, blank, repeated, very long, periodic and non-ASCII texts; all invented.
TEXTS = [None, "", " \n\t", PROSE[:1500], PROSE[:1500], PROSE[200:900], "x" * 1000, "x" * 500 + PROSE[1000:1400],
         PROSE[100:499], PROSE[:700] + "Q" + PROSE[700:1400], "ab" * 600, "Élan über naïve 東京 text " * 40,
         PROSE * 12, "MIT License, mit license; CC BY-NC 4.0", " " * 5000 + "end<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with an id that repeats for one pair, a null id, and columns with clashing names."""
    ids = [*range(len(TEXTS) - 2), 3, None]
    return spark.createDataFrame([(i, t, "a", 1, 2) for i, t in zip(ids, TEXTS)],
                                 "doc_id long, text string, start string, size int, n_chars int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def without_repeats(texts: list[str | None], window: int) -> list[tuple]:
    raws = [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + window] for r in raws for i in range(len(r) - window + 1))
    out = []
    for r in raws:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - window + 1):
            if counts[r[i:i + window]] > 1:
                gone[i:i + window] = True
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((len(r), int(gone.sum()), runs, np.frombuffer(r, np.uint8)[~gone].tobytes()))
    return sorted(out)


def words_without_repeats(texts: list[str | None], window: int) -> list[tuple]:
    """The same for words of at most seven bytes."""
    split = [re.findall("[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1
                for k in range(window)}
        out.append([w for i, w in enumerate(words) if i not in gone])
    return sorted(out)


def cut(docs, window: int) -> list[tuple]:
    rows = substring_dedup.cut_repeats(docs, window).collect()
    return sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows)


@pytest.mark.parametrize("window, chunk, bucket", [(5, 300, 1000), (60, 8 << 20, 64 << 20), (60, 2000, 500), (400, 3000, 9000)])
def test_repeated_strings_are_cut_out(docs, no_docs, monkeypatch, window, chunk, bucket):
    """Also with many chunks and buckets."""
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket)
    monkeypatch.setattr(substring_dedup, "STEP", 997)  # hashed in parts, whatever the order of the rows
    assert cut(docs, window) == without_repeats(TEXTS, window)
    assert substring_dedup.cut_repeats(no_docs).count() == 0


def test_rows_keep_all_their_columns(spark):
    """Names that the result uses too, a null and a very large id, and types that pandas would change."""
    rows = [(2 ** 60 + 1, "a", 5, "k", [1, None]), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int, kept string, chunk array<int>")
    assert sorted(map(str, substring_dedup.cut_repeats(docs).select("row.*").collect())) == sorted(map(str, docs.collect()))


@pytest.mark.parametrize("passage, side", [(150, 300), (130, 200), (101, 40)])
def test_a_passage_in_many_different_texts(spark, monkeypatch, passage, side):
    """All surroundings differ, so every text has blocks of its own around the same core."""
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 20_000)
    rng = np.random.default_rng(passage)
    line = "".join(rng.choice(list("ijklmnop "), passage))
    sides = ["".join(rng.choice(list("abcdefgh "), side)) for _ in range(400)]
    texts = [a + line + b for a, b in zip(sides[::2], sides[1::2])] + [sides[0][side // 2:] + line + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for window in (60, 100):
        assert cut(docs, window) == without_repeats(texts, window)


@pytest.mark.parametrize("phrase", ["x", "over and ", "again, ten times or a hundred. "])
def test_a_phrase_repeated_over_and_over(spark, phrase):
    texts = ["Before it. " + phrase * 150 + "After.", phrase * 40, phrase * 9 + "End"]
    raws = [t.encode() for t in texts]
    blocks = substring_dedup.Blocks(substring_dedup.Symbols(raws, False), 100)
    assert blocks.new.sum() < 40  # different ones, whatever the number of repeats
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert cut(docs, 100) == without_repeats(texts, 100)


def test_repeated_words_are_cut_out(spark):
    rng = np.random.default_rng(4)
    words = ["Ünï", "a", "seven77", *(f"w{i}" for i in range(60))]
    parts = [" ".join(rng.choice(words, 30)) for _ in range(30)]
    texts = [None, "", " ", *("\n ".join(rng.choice(parts, 4)) for _ in range(40)), parts[0], "a " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for window in (6, 25, 51):
        rows = substring_dedup.cut_repeats(docs, window, words=True).collect()
        assert sorted(bytes(r.kept).decode().split() for r in rows) == words_without_repeats(texts, window)


def test_long_words_are_several_symbols():
    symbols = substring_dedup.Symbols([b"internationally a", b"", b" tiny\x00"], True)
    assert (symbols.begins.tolist(), symbols.stops.tolist()) == ([0, 7, 14, 16, 20, 24], [7, 14, 15, 17, 24, 25])
    assert symbols.ends.tolist() == [4, 4, 6]
    assert len(set(symbols.values.tolist())) == 6


def test_maximal_repeats_list_all_occurrences():
    bodies = [b"1" + b"abcdefgh" * 10 + b"2", b"3" + b"abcdefgh" * 10 + b"4"]
    values = np.frombuffer(b"".join(bodies), np.uint8).astype(np.uint64)
    found = set(suffix_array.repeats(values, np.array([82, 82]), 79))
    assert {(string, start, end) for _, string, start, end in found} >= {(0, 1, 81), (1, 1, 81)}


def phrase_places(text: str | None) -> tuple:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in license_scan.PHRASES.items():
        own = phrase.split()
        hits = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += hits
        labels |= {label} if hits else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_base_licence_phrases(docs, no_docs):
    rows = license_scan.scan(docs).collect()
    assert Counter((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows) == Counter(
        map(phrase_places, TEXTS))
    assert license_scan.scan(no_docs).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the GNU Lesser General Public License, version 2.1.", "lgpl"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ("released under the terms of the Mozilla Public License 2.0", "mpl"),
    ("CC BY-NC 4.0", "cc-by,cc-by-nc"),
    ("a licensed driver admitted to mit", ""),
])
def test_licence_rules_prefer_the_longer_match(spark, text, labels):
    assert license_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == labels


def test_every_licence_notice_is_found_wherever_it_stands(spark):
    cases = [
        ("released under the GNU GPL v3", "gpl"),
        ("distributed under the AGPL", "agpl"),
        ("published by MIT, available with Python", ""),
        *((f"Apache License, {'word ' * n}GNU Lesser General Public License", "apache,lgpl") for n in range(0, 60, 3)),
        ("word " * 50 + "MIT License " * 60 + "word " * 11 + "licensed under the ISC", "isc,mit"),
        ("Creative Commons Attribution-ShareAlike License, or the Creative Commons Attribution License", "cc-by,cc-by-sa"),
    ]
    rows = license_scan.scan(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)],
                                                   "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {i: labels for i, (_, labels) in enumerate(cases)}


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice."""
BSD_THIRD = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""


def test_common_notices_and_near_misses(spark):
    cases = [
        ("License: MIT", "mit"), ('"version": "1.0", "license": "MIT", "main": "index.js"', "mit"),
        ("license = BSD-3-Clause", "bsd-3-clause"), ("License: GPL-3.0", "gpl"), ("License: ISC", "isc"),
        ("Apache-2.0", "apache"), ("License: Apache-2.0", "apache"),
        (MIT_TEXT, "mit"), ("word " * 45 + MIT_TEXT, "mit"), (BSD_TEXT, "bsd"), (BSD_TEXT + BSD_THIRD, "bsd,bsd-3-clause"),
        (ISC_TEXT + ", provided that the above copyright notice appears in all copies.", "isc"),
        (ISC_TEXT + ". THE SOFTWARE IS PROVIDED AS IS", "0bsd"),
        ("He showed his driver's license. MIT students laughed.", ""), ("under this license BSD systems run", ""),
        ("Apache 2.0.63 fixes two bugs", ""), ("the Apache 2.0 web server", ""), ("Apache 2.4", ""),
        ("permission is hereby granted to park", ""), ("in source and binary forms", ""),
    ]
    rows = license_scan.scan(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)],
                                                   "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {i: labels for i, (_, labels) in enumerate(cases)}


def test_secret_spans():
    """All credentials here are made up."""
    hexes, key = "0123456789abcdef01234567", "AKIA" + "Q7" * 8
    text = f"Password = 'abc123' token=ab {key} {hexes} secret=token :abcdef"
    found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find(text)]
    assert found == [("assign", "Password = 'abc123"), ("access", key), ("hex", hexes)]
    assert hexes not in secret_scan.redact(text) and secret_scan.redact("plain") == "plain"


@pytest.mark.parametrize("size", [32, 40])
@pytest.mark.parametrize("alphabet", [
    string.digits + "ABCDEF", string.ascii_uppercase + "234567", string.ascii_lowercase + "234567",
    string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_"])
def test_random_strings_of_every_alphabet_are_found(alphabet, size):
    """The strings are drawn for the test; none is a real key."""
    rng = np.random.default_rng(5)
    drawn = ["".join(rng.choice(list(alphabet), size)) for _ in range(200)]
    caught = sum(any(k == 3 for _, k, _ in secret_scan.find(f"x {s} y")) for s in drawn)
    assert caught > 0.85 * len(drawn)


def test_ordinary_strings_are_not_secrets():
    ordinary = ["how-to-write-a-report-in-2024-for-everyone", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1", "1" * 40,
                "customerrelationshipmanagement2", "internationalisation_of_user_interfaces_v2"]
    # Long runs of hexadecimal digits are a known format of their own, so only the battery's verdict counts.
    assert not any(k == 3 for s in ordinary for _, k, _ in secret_scan.find(s))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known formats by searching on from the end of each match."""
    patterns = (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "(AKIA)[A-Z0-9]+", "()[0-9a-f]+")
    least, spans = (6, 20, 24), []
    for kind, pattern in enumerate(patterns):
        at = 0
        while m := re.compile(pattern).search(text, at):
            at = m.end()
            if len(m[2] if kind == 0 else m[0]) >= least[kind]:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_known_formats_match_the_plain_search():
    """Texts are random pieces of keys and words, made up for the test."""
    rng = np.random.default_rng(9)
    pieces = ["password", "PassWd", "api_key", "apikey", "secret", "token", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "'", '"',
              " ", "=", ":", "\n", "deadbeef", "é", "ſecret", "x", ".", "A1B2C3"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(1, 14)))
        assert [s for s in secret_scan.find(text) if s[1] < 3] == base_spans(text), text


def test_texts_full_of_hashes_take_linear_time():
    """The hashes are made up for the test."""
    text = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000))
    started = time.monotonic()
    assert len(secret_scan.find(text)) == 100_000
    assert time.monotonic() - started < 30


def test_names_in_code_are_not_secrets():
    names = ["MyLongClassNameForTesting2", "TestHttpServerV2ResponseParser", "convertUtf8ToUtf16LittleEndian"]
    assert all(secret_scan.find(f"class {name}: pass") == [] for name in names)


def test_secret_scan_of_odd_rows(docs, no_docs):
    assert secret_scan.scan(docs).count() == len(TEXTS) and secret_scan.scan(no_docs).count() == 0


def test_shards_are_even_and_places_gapless(docs, spark, no_docs):
    many = spark.range(2000).selectExpr("id AS doc_id", "repeat('a', cast(id % 97 as int)) AS text")
    rows = slot_shards.shard(many, shards=7).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 7 and loads.max() - loads.min() < 150
    for frame in (rows, slot_shards.shard(docs, shards=3).toPandas()):
        for _, own in frame.groupby("shard"):
            assert sorted(own["slot"]) == list(range(len(own)))
    assert slot_shards.shard(no_docs).count() == 0


def test_rebalancing_edits_the_stored_map(spark, tmp_path):
    path, sizes = str(tmp_path / "map"), {slot: 10 + slot % 5 for slot in range(64)}
    first = slot_shards.rebalance(slot_shards.first_map(4, 64), sizes)
    slot_shards.save_map(spark, first, path)
    grown = slot_shards.rebalance(slot_shards.load_map(spark, path), sizes, 5)
    slot_shards.save_map(spark, grown, path)
    assert slot_shards.load_map(spark, path) == grown and slot_shards.load_map(spark, path, first.version) == first
    moved = [new for old, new in zip(first.owners, grown.owners) if old != new]
    assert set(moved) == {4} and len(moved) < 20


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_encoding_equals_the_library_and_decodes_back(docs, spark, library):
    from pyspark.sql import functions as F

    rows = docs.select("text", bpe.round_trip(F.col("text"), spark).alias("c")).collect()
    for text, (ids, decoded) in rows:
        assert bpe.unpack(bytes(ids)) == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_long_words_take_no_quadratic_time(library):
    with open(tokenizer_file(), encoding="utf-8") as f:
        coder = bpe.tokenizer(f.read())
    word = "theand" * 20_000
    assert bpe.unpack(coder.encode(word)) == library.encode(word, add_special_tokens=False).ids


def test_packing_loses_no_token_and_pads_nothing(docs, no_docs, library):
    rows = packing.pack(docs).toPandas()
    lengths = rows.groupby("sequence_id")["length"].sum()
    assert all(n == packing.WINDOW or n & (n - 1) == 0 for n in lengths)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    for doc in (0, 6, 12):
        ids = np.array(library.encode(TEXTS[doc] or "", add_special_tokens=False).ids + [packing.END], "<u4")
        own, at = rows[rows["doc_id"] == doc].sort_values("start"), 0
        for piece in own.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert zlib.crc32(ids[piece.start:at].tobytes()) == piece.ids_crc32
        assert at == len(ids)
    assert packing.pack(no_docs).count() == 0


def slow_fingerprint(text: str | None) -> int:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs):
    words = PROSE.split()
    texts = [t for _, t in sorted((i, " ".join(words[:i * 7 % 50] + ["new"] + words[i * 7 % 50:400 + i % 3]))
                                  for i in range(60))] + TEXTS
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = list(map(slow_fingerprint, texts))
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                for i in range(len(texts))]
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == dict(enumerate(zip(prints, root)))
    assert simhash.near_duplicates(docs).count() == len(TEXTS) and simhash.near_duplicates(no_docs).count() == 0


def test_repeated_words():
    assert quality.repeated_words(b"a b c d a b c".split()) == 6
    assert quality.repeated_words(b"a a a a".split()) == 4
    assert quality.repeated_words(b"a b c".split()) == 0


def test_quality_separates_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    fitted = labels.filter("quality = 1 AND doc_id % 2 = 0").select("doc_id")
    judged = quality.judge(spark.read.parquet(f"{folder}/documents.parquet"), fitted)
    held = judged.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("NOT base_failed").toPandas()
    assert ((held["quality"] == 1) == held["kept"]).mean() > 0.97


def test_threshold_covers_trusted_documents_beyond_the_fitted_sample(spark, monkeypatch):
    """Only two documents may be fitted; the threshold still comes from all the others."""
    monkeypatch.setattr(quality, "TRUSTED_ROWS", 2)
    monkeypatch.setattr(quality, "MARGIN", 0.0)
    monkeypatch.setattr(quality, "TRUSTED_LOSS", 0.5)
    rng = np.random.default_rng(3)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"[:2 + i % 7]), 5)) for _ in range(80)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.judge(docs, docs.select("doc_id")).toPandas()
    assert 28 <= (rows["kept"] | rows["base_failed"]).sum() <= 32


def test_quality_of_odd_rows(docs, no_docs):
    trusted = docs.select("doc_id").limit(3)
    rows = quality.judge(docs, trusted).toPandas()
    assert len(rows) == len(TEXTS) and rows.loc[rows["n_words"] < 50, "base_failed"].all()
    assert quality.judge(no_docs, trusted).count() == 0
    assert quality.judge(docs, trusted.limit(0)).count() == len(TEXTS)


def test_digest_of_kept_bytes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = substring_dedup.documents_without_repeats(spark, folder).toPandas()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("text").toPandas()["text"]
    want = Counter((n, k, s, hashlib.sha256(raw).hexdigest()) for n, k, s, raw in without_repeats(list(texts), 400))
    assert Counter(rows[["n_bytes", "n_removed", "n_spans", "kept_sha256"]].itertuples(index=False, name=None)) == want
