"""Nearest neighbours against exact search, derived archive records, and the whole pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from exitwatch.llm import forest, warc_derivatives


def test_neighbours_of_small_tables_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(80, 6)).tolist(), [0.0] * 6, None, [float("nan")] + [1.0] * 5, [1.0, None] * 3]
    vectors += [vectors[0]] * 15  # one very common vector
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, score string")
    found = forest.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    usable = [i for i, v in enumerate(vectors) if i < 80 or i >= 84]
    assert set(found["query_id"]) == {0, 20, 40, 60}
    for query, own in found.groupby("query_id"):
        far = {i: float(np.sqrt(((np.array(vectors[i]) - np.array(vectors[query])) ** 2).sum()))
               for i in usable if i != query}
        want = sorted(far, key=lambda i: (far[i], i))[:10]
        own = own.sort_values("rank")
        assert list(own["vec_id"]) == want and list(own["rank"]) == list(range(1, 11))
        assert np.allclose(own["score"], [far[i] for i in want])
    assert forest.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_recall_in_full_blocks(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(5000, 32))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = forest.nearest(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = ((vectors - vectors[query]) ** 2).sum(axis=1)
        hits += len(set(own["vec_id"]) & set(np.argsort(far)[1:11]))
    assert hits >= 0.9 * 500


@pytest.fixture(scope="module")
def responses(spark):
    """Made-up responses: a page with hidden parts and entities, and one of nulls."""
    html = ('<html lang="en"><head><title>A &amp; B</title><script>var t="</p>";</script></head>'
            '<body><p>One<br>two</p><a href="/x">link</a></body></html>')
    return spark.createDataFrame(
        [(7, "<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX: y", html, "sha1:Q"),
         (8, None, None, None, None, None, None)],
        "page_id long, record_id string, target_uri string, date string, http_headers string, payload string, "
        "payload_digest string")


def test_derived_records_refer_to_their_response(responses):
    rows = {r.warc_type: r for r in warc_derivatives.derive(responses).filter("page_id = 7").collect()}
    text, meta = rows["conversion"], rows["metadata"]
    assert text.block == "One\ntwo\nlink"
    assert "title: A & B" in meta.block and "outlink: /x" in meta.block and text.warc_record_id in meta.block
    for record in rows.values():
        assert record.refers_to == "<urn:uuid:1>" and record.source_digest == "sha1:Q"
        assert "WARC-Refers-To: <urn:uuid:1>\r\n" in record.record and "\r\n X: y\r\n" in record.record
        head, block = record.record.split("\r\n\r\n", 1)
        assert block == record.block and f"Content-Length: {len(block.encode())}" in head


def test_null_and_missing_responses(responses, tmp_path):
    records = warc_derivatives.derive(responses)
    assert records.count() == 4 and records.filter("record IS NULL").count() == 0
    assert warc_derivatives.derive(responses.limit(0)).count() == 0
    warc_derivatives.write(records, str(tmp_path / "warc"))


#: Broken markup, made up for the test, and what has to be left of it.
BROKEN = {
    "<p>a</p><![foo[ bar ]]><p>b</p>": "a\nb", "<p>a</p><![ if x ]><p>b</p>": "a\nb", "<!": None, "<![": None, "<a": None,
    "<!DOCTYPE [": None, "<title>Head<p>Body text</p>": "Head\nBody text", "</p></p><p a='1' a=2 >x</p": None,
    "<title>T</title><![endif]--><p>x": "x", "&#xD800;&#9999999999; &bogus; <p>x</p>": None, "\x00<p>\x00</p>": None}


def test_broken_pages(spark):
    rows = [(i, html) for i, html in enumerate(BROKEN)]
    table = spark.createDataFrame(rows, "id long, payload string").selectExpr(
        "id", "payload", *(f"'' as {c}" for c in ("record_id", "target_uri", "date", "http_headers", "payload_digest")))
    found = {r.id: r.block for r in warc_derivatives.derive(table).filter("warc_type = 'conversion'").collect()}
    assert len(found) == len(BROKEN)
    assert all(want is None or found[i] == want for i, want in enumerate(BROKEN.values()))


def test_line_breaks_in_attributes_make_no_fields(responses):
    html = "<html lang='en\r\noutlink: http://false.example'><a href='/a\nb\u2028c'>x</a></html>"
    row = warc_derivatives.derive(responses.limit(1).withColumn("payload", F.lit(html))).filter("warc_type = 'metadata'").first()
    assert [line.split(": ")[0] for line in row.block.splitlines()] == ["title", "language", "derived-text", "outlink"]


def test_other_columns_are_carried_whatever_their_names(responses):
    extra = ["page", "block", "new", "response", "record", "warc_type", "kinds"]
    records = warc_derivatives.derive(responses.withColumns({c: F.lit(i) for i, c in enumerate(extra)}))
    row = records.first().asDict()
    assert [row[f"response_{c}" if c in ("block", "record", "warc_type") else c] for c in extra] == list(range(len(extra)))
    assert len(records.columns) == len(set(records.columns))
