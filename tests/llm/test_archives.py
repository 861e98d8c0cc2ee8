"""Web archives and document fingerprints."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan
from tests.llm.conftest import prose

from registrar.llm.fingerprints import differing_stretches, fingerprint_edits, fingerprints, keys_of, peeled
from registrar.llm.warc import WarcReader, read_warc, write_warc


@pytest.fixture(scope="module")
def pages(spark):
    # Made-up pages: copies over and under the size from which copies are revisits, and odd addresses.
    large, small = "<p>ö</p>" * 200, "<p>x</p>"
    rows = [(1, "http://a.example/1", large), (5, "http://a.example/ü?q=ß", large), (3, None, large), (2, "http://b.example/", small),
            (4, "", small), (6, "http://b.example/6", None), (7, "http://b.example/7", ""), (8, "http://c.example/8", "\r\n\r\n" * 500),
            (9, "http://c.example/9\r\nX: y", "é" * 300_000), (None, "http://c.example/", large), (5, "http://a.example/5", large)]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")


def test_archives_give_back_every_page(spark, pages, folder):
    write_warc(pages, folder)
    got = read_warc(spark, folder).collect()
    large = [r for r in pages.collect() if r.html and r.html.startswith("<p>ö")]
    digest = hashlib.sha1(large[0].html.encode()).hexdigest()
    assert len(got) == 11
    assert {(r.record_id, r.refers_to) for r in got if r.record_type == "revisit"} == {("urn:page:1", "urn:page:5"), ("urn:page:3", "urn:page:5")}
    assert all(r.payload is None and r.payload_digest == digest and r.payload_bytes == len(large[0].html.encode())
               for r in got if r.record_type == "revisit")
    stored = sorted(bytes(r.payload) for r in got if r.record_type == "response")
    expected = [(r.html or "").encode() for r in pages.collect() if r.page_id not in (1, 3)]
    assert stored == sorted(expected)
    assert all(hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in got if r.record_type == "response")


def test_filters_on_headers_reach_the_source(spark, pages, folder):
    header, other = EqualTo(("record_type",), "revisit"), GreaterThan(("payload_bytes",), 5)
    assert list(WarcReader(folder, True).pushFilters([header, other])) == [other]
    write_warc(pages, folder)
    found = read_warc(spark, folder).filter((F.col("record_type") == "revisit") & F.col("record_id").startswith("urn:page:"))
    assert found.count() == 2
    assert read_warc(spark, folder, payload=False).filter(F.col("payload").isNotNull()).isEmpty()


def test_archives_of_other_writers(spark, tmp_path):
    record = lambda kind, body: f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(record("warcinfo", "software: test")) + gzip.compress(record("resource", "abc" * 90_000)))
    (tmp_path / "_unfinished.warc.gz").write_bytes(b"cut short")
    got = read_warc(spark, str(tmp_path)).orderBy("record_type").collect()
    assert [(r.record_type, bytes(r.payload)) for r in got] == [("resource", b"abc" * 90_000), ("warcinfo", b"software: test")]


def test_empty_tables_of_pages_and_fingerprints(spark, pages, no_docs, folder):
    write_warc(pages.limit(0), folder)
    assert read_warc(spark, folder).isEmpty()
    assert fingerprint_edits(no_docs).isEmpty()


def stretches(spark, texts: list[str]) -> dict[str, set[str]]:
    """The stretches of words that a fingerprint holds of each text."""
    words = {text: [w for w in re.split(r"[ \t-\r]+", text) if w] for text in texts}
    rows = spark.createDataFrame([(w,) for w in sorted(set(chain(*words.values())))], "word string")
    number = dict(rows.select("word", F.xxhash64("word")).collect())
    found = {}
    for text, own in words.items():
        ends = [i + 1 for i, w in enumerate(own) if i in (0, 1, 3, 7) or number[w] <= min(number[x] for x in own[max(0, i - 2) : i + 3])]
        found[text] = {" ".join(own[i:j]) for i, j in pairwise([0, *ends, len(own)])} - {""}
    return found


def near(a: set[str], b: set[str]) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_tell_how_much_texts_share(spark, docs, rows):
    named = dict(sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}, reverse=True))
    order = list(named)
    following = dict(zip(order, order[1:] + order[:1]))
    got = fingerprint_edits(docs.filter("doc_id is not null")).collect()
    assert len(got) == len([r for r in rows if r[0] is not None])
    changed = {i: text[: len(text) - len(text) // 3] + named[following[i]][: len(text) // 3] for i, text in named.items()}
    parts = stretches(spark, [*named.values(), *changed.values()])
    by_text = {}
    for r in got:
        text, other, edited = named[r.doc_id], named[following[r.doc_id]], changed[r.doc_id]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_edited == pytest.approx(near(parts[text], parts[edited]))
        assert r.near_next == pytest.approx(near(parts[text], parts[other]))
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert (r.fingerprint == r.edited_fingerprint) == (parts[text] == parts[edited])


def test_fingerprints_of_rows_without_ids(docs, rows):
    assert fingerprint_edits(docs).count() == len(rows)


def test_edited_texts_of_any_length_stay_alike(spark):
    # Made-up texts, each followed by a short one, so that the edit also shortens them; the last has no spaces.
    draw = random.Random(5)
    texts = [prose(draw, 1000)[:size].replace("\n", " ") for size in (60, 260, 400, 2100, 2630, 6000)]
    texts.append("".join(draw.choices("天地玄黄宇宙洪荒日月盈昃辰宿列张", k=300)))
    rows = [(2 * i + own, text if own else "End") for i, text in enumerate(texts) for own in (0, 1)]
    got = fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id % 2 = 1").collect()
    assert len(got) == len(texts)
    assert all(r.near_edited > 0.4 for r in got)


def test_two_fingerprints_give_back_what_differs(docs, rows):
    got = fingerprint_edits(docs.filter("doc_id is not null")).distinct()
    found = differing_stretches(got, "fingerprint", "edited_fingerprint", "doc_id").collect()
    n_found = Counter(r.pair for r in found)
    assert len({(r.pair, r.digest) for r in found}) == len(found)
    assert {r.in_first for r in found} == {True, False}
    for r in got.collect():
        assert (n_found[r.doc_id] == 0) == (r.near_edited == 1.0)
    again = differing_stretches(got, "fingerprint", "fingerprint", "doc_id")
    assert again.isEmpty()
    assert differing_stretches(got.limit(0), "fingerprint", "edited_fingerprint", "doc_id").isEmpty()


def test_tables_grow_until_all_keys_come_back():
    draw = np.random.default_rng(3)
    sizes = [0, 1, 2, 3, 40, 41, 5000, *[12] * 400]
    a = [draw.integers(-(2**63), 2**63 - 1, n) for n in sizes]
    b = [np.concatenate([own[: len(own) // 2], draw.integers(-(2**63), 2**63 - 1, n)]) for own, n in zip(a, reversed(sizes), strict=True)]
    sides = [(keys_of(np.concatenate(x)), np.repeat(np.arange(len(x)), [len(y) for y in x])) for x in (a, b)]
    start = np.full(len(sizes), 8)
    width, (keys, text) = peeled(sides, start)
    assert (start == 8).all() and width.max() > 1000
    left = [set() for _ in sizes]
    for key, i in zip(keys.tolist(), text.tolist(), strict=True):
        assert key not in left[i]
        left[i].add(key)
    assert left == [set(keys_of(x).tolist()) ^ set(keys_of(y).tolist()) for x, y in zip(a, b, strict=True)]
    assert len(fingerprints(sides[0], len(sizes))[1]) == len(sizes)
