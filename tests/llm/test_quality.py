"""Quality rules, toxicity scores and source mixing."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tests.conftest import data_dir

from registrar.llm.jobs import document_toxicity
from registrar.llm.mixing import fly, land, mix_sources, take_mix
from registrar.llm.quality_rules import apply_quality_rules
from registrar.llm.toxicity import Lexicon, Scorer, learn_lexicon, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_plain_counting(docs, rows):
    got = apply_quality_rules(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter(
        (r[0], *counted(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_thresholds_follow_the_language(spark):
    # Made-up texts: one language has long words, and one document of each language is unlike the others.
    draw = random.Random(3)
    text = lambda letters: " ".join("".join(draw.choices("abcdefgh", k=letters + draw.randint(-1, 1))) for _ in range(50))
    rows = [(i, text(5 if i % 2 else 15), "short" if i % 2 else "long", "web") for i in range(600)]
    rows += [(1000, text(15), "short", "web"), (1001, text(5), "long", "web"), (1002, text(5) + " $ % #" * 30, "short", "web")]
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.filter("not kept").collect()} == {1000, 1001, 1002}


def test_empty_tables_of_quality(spark, no_docs):
    assert apply_quality_rules(no_docs).isEmpty()
    assert mix_sources(no_docs).isEmpty()
    assert take_mix(no_docs).isEmpty()
    lexicon = learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert score_toxicity(no_docs, lexicon).isEmpty()


def test_toxicity_holds_on_labels_it_has_not_seen(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    got = document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = (got[got["toxic"] == label] for label in (1, 0))
    assert (toxic["predicted"] == 1).mean() > 0.9
    assert (clean["predicted"] == 0).mean() > 0.98


def test_disguised_words_are_found():
    scorer = Scorer(Lexicon({"zorgl": 4.0}, frozenset({"mount zorgle"}), (-3.0, 1.0, 1.0)))
    plain = scorer.measure("you zorgling thing")
    assert plain > (0, 0)
    for text in ("you Z0RGLing thing", "you zοrgling thing", "you zor​gling thing", "you ｚorgling thing"):
        assert scorer.measure(text) == plain
    assert scorer.measure("near mount zorgle today") == scorer.measure("") == (0, 0)
    assert scorer.measure("a bezorgler") == (0, 0)


def test_scores_of_odd_rows(docs):
    got = score_toxicity(docs, Lexicon({}, frozenset(), (-5.0, 0.0, 0.0)))
    assert got.count() == docs.count() and got.filter("score is null or predicted <> 0").isEmpty()


def test_flight_keeps_documents_and_tokens():
    rng = np.random.default_rng(5)
    sizes = rng.lognormal(5, 2, 5000).round()
    sizes[::-1].sort()
    chances = np.full(5000, 0.37)
    moved = fly(chances, sizes, np.arange(5000))
    still = (moved > 0) & (moved < 1)
    assert still.sum() <= 2
    assert moved.sum() == pytest.approx(chances.sum(), abs=1e-3)
    assert moved @ sizes == pytest.approx(chances @ sizes, rel=1e-6)
    assert set(land(moved[still], sizes[still])) <= {0.0, 1.0}


def test_flight_keeps_every_chance_on_average():
    sizes = np.array([90.0, 50, 40, 20, 10, 5])
    chances = np.array([0.2, 0.7, 0.5, 0.4, 0.9, 0.3])
    runs = [fly(chances, sizes, np.random.default_rng(i).integers(0, 2**62, 6)) for i in range(4000)]
    assert np.mean(runs, axis=0) == pytest.approx(chances, abs=0.04)


def targets(sizes: dict, total: float = 1.5, most: float = 2.0) -> dict:
    """Shares by weight, with what exceeds a limit dealt again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    got, left = {}, total * sum(sizes.values())
    while True:
        share = left / sum(w for s, w in weights.items() if s not in got)
        over = [s for s in sizes if s not in got and weights[s] * share > most * sizes[s]]
        if not over:
            return got | {s: weights[s] * share for s in sizes if s not in got}
        for s in over:
            got[s] = most * sizes[s]
            left -= got[s]


def test_mix_meets_the_targets(spark):
    draw = random.Random(11)
    rows = [(i, " ".join(["word"] * draw.randint(0, 200)), draw.choice(["a", "b", "c", "é", None, "a", "a"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected = targets(dict(sizes))
    got = mix_sources(docs).collect()
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.copies * r.size
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, abs=200)
    assert {r.doc_id: r.copies for r in mix_sources(docs.repartition(3)).collect()} == {r.doc_id: r.copies for r in got}


def test_mix_of_odd_rows(docs, rows):
    got = mix_sources(docs)
    assert got.count() == len(rows)
    words = sum(r["size"] * r["copies"] for r in got.collect())
    taken = take_mix(docs)
    assert taken.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in taken.collect()) == words


def test_mix_makes_up_for_a_document_of_half_its_source(spark):
    draw = random.Random(4)
    rows = [(i, "word " * draw.randint(1, 120), "ab"[i % 2]) for i in range(600)] + [(600, "word " * 20_000, "a")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 20


def test_phrases_reach_back_over_long_words():
    scorer = Scorer(Lexicon({"zorgl": 4.0}, frozenset({"m" * 60 + " zorgle"}), (-3.0, 1.0, 1.0)))
    assert scorer.measure("m" * 60 + " " * 50 + "zorgle") == (0, 0)
