"""Derived WARC records: metadata and plain text of archived responses.

Every response gives two records.  The metadata record lists title, language and
outgoing links; the conversion record holds the page's text.  Both name the response
they refer to, with its address, date and payload digest, and keep its HTTP headers;
the metadata record also names the conversion record.  Record ids are derived from
the response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exitwatch.llm.tables import prepare_workers


_BLOCKS = {"p", "div", "br", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article",
           "section", "header", "footer", "nav", "main", "aside", "blockquote", "pre", "title"}
_HIDDEN = {"script", "style", "noscript", "template"}
_TITLE, _TITLE_END = re.compile(r"(?i)<title\b[^>]*>"), re.compile(r"(?i)</title\b")


class Page(HTMLParser):
    """Title, language, links and visible text of one HTML page, however broken.

    The text of a title that is never closed belongs to the page's text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.title, self.language, self.links, self.parts = "", "", [], []
        self.hidden, self.in_title = 0, False
        self.feed(html if _TITLE_END.search(html) else _TITLE.sub(" ", html))
        self.close()
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\n"))
        self.text = "\n".join(line for line in lines if line)

    def parse_html_declaration(self, i: int) -> int:
        # As in browsers, <![if IE]> and the like are comments, of whatever kind they claim to be.
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        values = dict(attrs)
        if tag == "html":
            self.language = " ".join((values.get("lang") or "").split())
        elif tag == "a" and values.get("href"):
            self.links.append(" ".join(values["href"].splitlines()))
        self.hidden += tag in _HIDDEN
        self.in_title |= tag == "title"
        if tag in _BLOCKS:
            self.parts.append("\n")

    def handle_endtag(self, tag: str) -> None:
        self.hidden = max(0, self.hidden - (tag in _HIDDEN))
        if tag == "title":
            self.in_title = False
        if tag in _BLOCKS:
            self.parts.append("\n")

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.title = " ".join(f"{self.title} {data}".split())
        elif not self.hidden:
            self.parts.append(data)


def _pages(payloads: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in payloads:
        pages = [Page(html or "") for html in batch]
        yield pd.DataFrame({"title": [p.title for p in pages], "language": [p.language for p in pages],
                            "links": [p.links for p in pages], "text": [p.text for p in pages]})


def _record_id(source: Column, kind: str) -> Column:
    """A UUID made of the source record's id and the kind of the new record."""
    h = F.md5(F.concat(source, F.lit(f"#{kind}")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def digest(body: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(body.cast("binary"), 256))


def derive(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``http_headers``,
    ``payload`` (HTML) and ``payload_digest``; its other columns are carried along, with
    ``response_`` before a name that the result has itself.
    Returns ``warc_type``, ``warc_record_id``, ``refers_to``, ``target_uri``, ``date``,
    ``source_headers``, ``source_digest``, ``content_type``, ``block``,
    ``block_digest``, ``content_length`` and ``record``, the whole record as text
    without its closing blank lines.  A null payload is an empty page, other nulls are
    written as empty; repeated responses give repeated records.
    """
    prepare_workers(responses.sparkSession)
    own = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
    others = [c for c in responses.columns if c not in own]
    page = F.pandas_udf(_pages, "title string, language string, links array<string>, text string")
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in own if c != "payload"]
    # Other columns wait in a struct, where their names can't clash.
    read = responses.select(F.struct(*own, *[F.col(f"`{c}`") for c in others]).alias("response"), *filled,
                            page(F.col("payload")).alias("page"))
    conversion_id = _record_id(F.col("record_id"), "conversion")
    fields = F.concat(
        F.lit("title: "), F.col("page.title"), F.lit("\r\nlanguage: "), F.col("page.language"),
        F.lit("\r\nderived-text: "), conversion_id, F.lit("\r\n"),
        F.array_join(F.transform("page.links", lambda link: F.concat(F.lit("outlink: "), link, F.lit("\r\n"))), ""))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), _record_id(F.col("record_id"), "metadata").alias("id"),
                 F.lit("application/warc-fields").alias("content_type"), fields.alias("block")),
        F.struct(F.lit("conversion").alias("warc_type"), conversion_id.alias("id"),
                 F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("page.text").alias("block")))
    records = read.withColumn("new", F.explode(kinds)).select(
        "response", F.col("new.warc_type").alias("warc_type"), F.col("new.id").alias("warc_record_id"),
        F.col("record_id").alias("refers_to"), "target_uri", "date",
        F.col("http_headers").alias("source_headers"), F.col("payload_digest").alias("source_digest"),
        F.col("new.content_type").alias("content_type"), F.col("new.block").alias("block"))
    records = records.withColumns({"block_digest": digest(F.col("block")),
                                   "content_length": F.octet_length("block").cast("bigint")})
    folded = F.regexp_replace("source_headers", r"\r?\n", "\r\n ")
    lines = (("WARC-Type", F.col("warc_type")), ("WARC-Record-ID", F.col("warc_record_id")),
             ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("target_uri")),
             ("WARC-Refers-To", F.col("refers_to")), ("WARC-Refers-To-Target-URI", F.col("target_uri")),
             ("WARC-Refers-To-Date", F.col("date")), ("WARC-Source-Payload-Digest", F.col("source_digest")),
             ("WARC-Source-HTTP-Headers", folded), ("WARC-Block-Digest", F.col("block_digest")),
             ("Content-Type", F.col("content_type")), ("Content-Length", F.col("content_length").cast("string")))
    head = [part for name, value in lines for part in (F.lit(f"{name}: "), value, F.lit("\r\n"))]
    records = records.withColumn("record", F.concat(F.lit("WARC/1.1\r\n"), *head, F.lit("\r\n"), F.col("block")))
    result = [c for c in records.columns if c != "response"]
    carried = [F.col("response").getField(c).alias(f"response_{c}" if c in result else c) for c in others]
    return records.select(*carried, *result)


def write(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each task."""
    records.select("record").write.text(path, compression="gzip", lineSep="\r\n\r\n")
