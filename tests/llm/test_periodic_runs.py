"""Periodic runs, compared with a search of every distance from every word."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from registrar.llm.periodic_runs import collapse, collapse_runs, report_runs


def plain_runs(words: list[str], least: int, powers: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // powers + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(least, powers * period):
                stretch = words[start : start + length]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def without(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def in_circles(draw: random.Random, letters: str, size: int) -> list[str]:
    """Made-up words of few letters, often repeating from some place on."""
    words = [draw.choice(letters) for _ in range(size)]
    if size > 8 and draw.random() < 0.6:
        start = draw.randrange(size)
        period = 1 + (size - start) // draw.randint(3, 10)
        words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
    return words


@pytest.mark.parametrize(("least", "powers"), [(6, 4), (10, 3), (1, 5)])
def test_finds_every_run(least, powers):
    draw = random.Random(least)
    for _ in range(300):
        texts = [in_circles(draw, "abcdef"[: draw.randint(1, 6)], draw.randint(0, 90)) for _ in range(4)]
        space = draw.choice([" ", "\n", " \t "])
        joined, runs = collapse(pa.array([space.join(words) + draw.choice(["", " "]) for words in texts]), least, powers)
        for words, text, found in zip(texts, joined.to_pylist(), runs.to_pylist(), strict=True):
            expected = plain_runs(words, least, powers)
            assert [tuple(run.values()) for run in found] == expected
            assert text == without(words, expected)


def test_needs_three_turns():
    with pytest.raises(ValueError):
        collapse(pa.array(["a b a b"]), 4, 2)


def test_a_long_circle_is_one_run():
    words = [f"w{i}" for i in range(5_000)]
    _, runs = collapse(pa.array([" ".join(words * 5), "x " * 100_000]), 6, 4)
    assert runs.to_pylist() == [[{"start": 0, "length": 25_000, "period": 5_000}], [{"start": 0, "length": 100_000, "period": 1}]]


def test_odd_documents(docs, rows):
    cut = collapse_runs(docs.withColumnRenamed("key", "runs").withColumnRenamed("size", "own"))
    assert cut.columns == ["doc_id", "text", "lang", "source", "n_chars", "own", "runs"]
    got = sorted(((r.doc_id, r.text, len(r.runs)) for r in cut.collect()), key=repr)
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words, 6, 4) if len(words) < 2_000 else []
        expected.append((doc_id, None if text is None else without(words, runs), len(runs)))
    assert got == sorted(expected, key=repr)


def test_report(spark, no_docs):
    text = "go " + "a b " * 5 + "stop stop stop stop stop stop"
    report = report_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(report[0]) == (1, 2, 11, 6, 1, 6000, digest("1,10,2\n11,6,1\n"), digest("go a b stop"))
    assert tuple(report[1]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert report_runs(no_docs).count() == 0
