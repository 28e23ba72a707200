"""Secrets in documents: known key formats, and strings that look random.

Known formats are matched by pattern.  Any other long unbroken string goes through
a randomness battery: its encoding is inferred (hexadecimal, base32, base36, base64), its
characters become numbers in that alphabet, and three tests ask whether they depart
from random draws: chi-squared uniformity, runs about the middle, and serial
correlation.  Within a document the candidates' p-values are judged together by a
weighted Benjamini-Hochberg step, which controls how many random strings are
wrongly dismissed as ordinary; short candidates, on which the tests have little
power, carry more weight and are dismissed more easily.  What is not dismissed is
reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exitwatch.llm.tables import prepare_workers, read


#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
#: Words joined by capitals, as in the names of classes; random characters hardly ever look like this.
_NAME = re.compile(r"(?:[A-Z]?(?:[a-z]++|[0-9]++)|[/_+-])++")
#: Letters from common to rare, so that words fill few cells of an alphabet of one case.
_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
#: Alphabets by inferred encoding, the narrowest first.
ALPHABETS = (
    "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", _LETTERS + "234567",
    _LETTERS + "0123456789", _LETTERS.upper() + "0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: Share of random strings that may be dismissed wrongly among all that are dismissed.
FALSE_DISCOVERY = 0.05


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _uniformity(codes: list[int], size: int) -> float:
    """Chi-squared test over equal cells of the alphabet, five draws expected in each."""
    cells = max(2, min(size, len(codes) // 5))
    counts = [0] * cells
    for c in codes:
        counts[c * cells // size] += 1
    share = [(-(-(i + 1) * size // cells) - -(-i * size // cells)) / size for i in range(cells)]
    chi2 = sum((n - len(codes) * s) ** 2 / (len(codes) * s) for n, s in zip(counts, share))
    k = cells - 1
    z = ((chi2 / k) ** (1 / 3) - (1 - 2 / (9 * k))) / math.sqrt(2 / (9 * k))  # Wilson and Hilferty
    return 0.5 * math.erfc(z / math.sqrt(2))


def _runs(codes: list[int], size: int) -> float:
    high = [2 * c >= size for c in codes]
    n, a = len(high), sum(high)
    b = n - a
    if not a or not b:
        return 2.0 ** (1 - n)
    mean = 2 * a * b / n + 1
    spread = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
    return _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 1.0


def _serial(codes: list[int]) -> float:
    n, mean = len(codes), sum(codes) / len(codes)
    spread = sum((c - mean) ** 2 for c in codes)
    if not spread:
        return 0.0
    r = sum((x - mean) * (y - mean) for x, y in zip(codes, codes[1:])) / spread
    return _two_sided((r + 1 / n) * math.sqrt(n))


def randomness(text: str) -> float | None:
    """p-value of "these characters are random draws"; None where no encoding fits.

    Strings without both letters and digits are ordinary words or numbers, and so are
    names of several words in mixed case.
    """
    body = text.rstrip("=")
    if 1 < sum(c.isupper() for c in body) <= sum(c.islower() for c in body) / 2 and _NAME.fullmatch(body):
        return None
    letters = sum(c.isalpha() for c in body)
    if not letters or letters == len(body) or not any(c.isdigit() for c in body):
        return None
    alphabet = next((a for a in ALPHABETS if set(body) <= set(a)), None)
    if alphabet is None:
        return None
    codes = list(map(alphabet.index, body))
    return min(1.0, 3 * min(_uniformity(codes, len(alphabet)), _runs(codes, len(alphabet)), _serial(codes)))


def dismissed(found: list[tuple[float, int]], level: float = FALSE_DISCOVERY) -> list[bool]:
    """Which of a document's candidates (p-value, length) are ordinary after all."""
    if not found:
        return []
    inverse = [1 / n for _, n in found]
    weights = [len(found) * w / sum(inverse) * 20 / min(n, 20 + n / 4) for w, (_, n) in zip(inverse, found)]
    scaled = [p / w for (p, _), w in zip(found, weights)]
    cut = max((p for k, p in enumerate(sorted(scaled), 1) if p <= level * k / len(scaled)), default=-1.0)
    return [p <= cut for p in scaled]


def find(text: str) -> list[tuple[int, int, int]]:
    """All spans of a text as (start, place of the kind in KINDS, end), in order."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), kind, m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX))
              for m in pattern.finditer(text)]
    spans.sort()
    starts, ends = [a for a, _, _ in spans], [0, *accumulate((b for _, _, b in spans), max)]
    judged = []
    for m in _CANDIDATE.finditer(text):
        # Known spans that begin before the candidate's end must all end before its start.
        if ends[bisect_left(starts, m.end())] <= m.start():
            p = randomness(m[0])
            if p is not None:
                judged.append((m.start(), m.end(), p))
    for (start, end, _), ordinary in zip(judged, dismissed([(p, b - a) for a, b, p in judged])):
        if not ordinary:
            spans.append((start, 3, end))
    return sorted(spans)


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every span replaced; overlapping spans give one mark."""
    out, done = [], 0
    for start, _, end in find(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            spans = find(text) if text else []
            kinds = [kind for _, kind, _ in spans]
            rows.append((*(kinds.count(k) for k in range(3)), _listed([s for s in spans if s[1] < 3]),
                         _listed(spans)))
        yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])


def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: redact(t) if t else t)


def redacted(text: Column, spark: SparkSession) -> Column:
    """A text column with its secrets replaced by a mark; nulls stay null."""
    prepare_workers(spark)
    return F.pandas_udf(_redacted, "string")(text)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets per document: a count for each known format, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, ordered by start and
    then kind, comma-joined (empty without any); ``base`` holds those of the known
    formats.  A null text counts as empty; every input row gives one row.
    """
    prepare_workers(docs.sparkSession)
    found = F.pandas_udf(_found, "n_assign long, n_access long, n_hex long, base string, spans string")
    return docs.select(F.col(f"`{key}`").alias("doc_id"), found(F.col(f"`{text}`")).alias("found")).select(
        "doc_id", "found.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, with a digest of the known formats' spans."""
    found = scan(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
