"""Similar documents and repeated lines against comparing all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from registrar.llm import similarity
from registrar.llm.jaccard_join import join_similar, keep_one_of_each
from registrar.llm.line_dedup import character_shingles, drop_repeated_lines
from registrar.llm.similarity import components, joining_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(words, n: int) -> frozenset:
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def merged(items, links) -> dict:
    """The least item that links connect each one to."""
    group = {x: {x} for x in items}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    return {x: min(g) for x, g in group.items()}


def groups(items: list, sets: dict, similarity: float) -> tuple[dict, Counter]:
    """The least item that each is connected to, and the number of its links."""
    root, links = {x: x for x in items}, Counter()
    for a, b in combinations(items, 2):
        if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((root[a], root[b]))
            root = {x: low if r == high else r for x, r in root.items()}
    return root, links


def test_classes_match_all_pairs(docs, rows):
    named = [r for r in rows if r[0] is not None]
    words = {r[0]: tuple(WORD.findall(r[1] or "")) for r in named}
    root, links = groups(sorted(words), {i: grams(w, 5) for i, w in words.items()}, 0.8)
    got = join_similar(docs.filter("doc_id is not null")).collect()
    assert len(got) == len(named)
    assert {r.doc_id: r.class_id for r in got} == root
    sizes = Counter(root[r[0]] for r in named)
    assert all(r.class_size == sizes[r.class_id] for r in got)
    assert all((r.n_links > 0) == (r.class_size > 1) for r in got)
    again = Counter(r[0] for r in named)  # rows that repeat a whole document
    twice = {i for i, n in again.items() if n > 1}
    near_twice = {root[i] for i in twice}
    assert all(r.n_links == links[r.doc_id] for r in got if r.class_id not in near_twice)


def test_one_document_of_each_class_stays(docs, rows):
    got = keep_one_of_each(docs)
    assert got.columns == docs.columns
    kept = [r.doc_id for r in got.collect()]
    classes = {r.root for r in join_similar(docs).collect()}
    assert len(kept) == len(classes)
    assert 7 in kept and not {60, 61, 66, 67, 68} & set(kept)


def test_large_group_of_near_copies_is_one_class(spark):
    # Made-up texts: 400 copies of one, each with another last word.
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{base} end{i}") for i in range(400)] + [(1000 + i, " ".join(f"u{i}x{j}" for j in range(30))) for i in range(50)]
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.class_id for r in got)[0] == 400
    assert all(r.n_links == (399 if r.doc_id < 1000 else 0) for r in got)
    assert all(r.class_size == 1 for r in got if r.doc_id >= 1000)


def test_links_of_a_loose_group_match_all_pairs(spark, monkeypatch):
    # Made-up texts: versions of one with changes of their own, so that only some are similar, and a few copies.
    monkeypatch.setattr(similarity, "PART_ITEMS", 16)
    draw = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{draw.random()}" if draw.random() < 0.015 else w for w in base) for _ in range(90)]
    texts += texts[:7]
    sets = {i: grams(t.split(), 5) for i, t in enumerate(texts)}
    root, links = groups(list(sets), sets, 0.8)
    got = join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: links[i] for i in sets}
    assert 0 < sum(links.values()) < len(texts) * (len(texts) - 1) / 2


def test_empty_tables_of_similar_texts(no_docs):
    assert join_similar(no_docs).isEmpty()
    assert keep_one_of_each(no_docs).isEmpty()
    assert drop_repeated_lines(no_docs).isEmpty()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (200, 200)]
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {(r["item"], r["root"]) for r in got.collect()} == {(i, 1) for i in range(1, 61)} | {(i, 100) for i in (100, 101, 102)}


@pytest.fixture(scope="module")
def repeated(spark):
    # Made-up lines: exact repeats, small changes, short lines and ones without words.
    footer = "All rights reserved by the invented publisher of this page, 2019."
    rows = [
        (1, f"First text of its own kind\n\n{footer}\nend"), (2, f"Second, quite different writing\n{footer}\n\nend"),
        (3, f"{footer.replace('2019', '2021')}\nThird line here stands alone"), (4, footer), (5, None), (6, ""),
        (7, "end\nend\n \nfin"), (8, "\n\n"), (None, f"{footer}\nwithout an id"), (2, f"Second, quite different writing\n{footer}\n\nend"),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string")


def test_only_the_first_of_similar_lines_stays(repeated):
    got = {r.doc_id: r.text for r in drop_repeated_lines(repeated).collect()}
    assert got == {
        1: "First text of its own kind\n\nAll rights reserved by the invented publisher of this page, 2019.\nend",
        2: "Second, quite different writing\n", 3: "Third line here stands alone", 4: "", 5: None, 6: "", 7: " \nfin", 8: "\n\n",
        None: "without an id"}
    assert drop_repeated_lines(repeated).count() == 10


def test_lines_match_all_pairs(docs, rows):
    seen, first = [], {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None and len(r[1] or "") < 3000}):
        for place, line in enumerate(text.split("\n")):
            if WORD.search(line):
                seen.append((doc_id, place, line))
                first.setdefault(line, (doc_id, place))
    sets = {at: grams(line, 6) for line, at in first.items()}
    root, _ = groups(sorted(first.values()), sets, 0.8)
    kept = defaultdict(set)
    for doc_id, place, line in seen:
        if root[first[line]] == (doc_id, place):
            kept[doc_id].add(line)
    few = docs.filter("doc_id is not null and coalesce(length(text), 0) < 3000")
    got = drop_repeated_lines(few, recall=0.99999).collect()
    assert {r.doc_id: {x for x in (r.text or "").split("\n") if WORD.search(x)} for r in got} == {r.doc_id: kept[r.doc_id] for r in got}


def test_members_that_sets_share(monkeypatch):
    monkeypatch.setattr(similarity, "COLUMNS", 2)
    sets = [{1, 2, 3}, {2, 3, 4}, {9}, {1, 2, 3, 4, 9}, {7}]
    got = similarity.shared_counts([np.array(sorted(x), np.uint64) for x in sets])
    assert all(got[i, j] == len(sets[i] & sets[j]) for i, j in combinations(range(len(sets)), 2))


def test_tiles_of_a_crowded_band_find_all_links(spark, monkeypatch):
    # Made-up lines around one, each with other changes, so that only some are similar.
    draw = random.Random(3)
    base = [f"w{i}" for i in range(40)]
    texts = [" ".join(draw.choice("abcdef") * 3 if draw.random() < 0.06 else w for w in base) for _ in range(120)]
    monkeypatch.setattr(similarity, "PART_ITEMS", 16)
    rows = spark.createDataFrame([(1, i, i) for i in range(120)], "band long, item long, root long")
    stored = spark.createDataFrame(list(enumerate(texts)), "item long, text string")
    got = similarity.compared_in_tiles(rows, lambda some: some.join(stored, "item"), partial(character_shingles, n=6), 0.8)
    sets = [grams(t, 6) for t in texts]
    expected = {(a, b) for a, b in combinations(range(120), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert 0 < len(expected) < 120 * 119 / 2
    links = got.collect()
    assert merged(range(120), [(r.a, r.b) for r in links]) == merged(range(120), expected)
    halves = similarity.compared_in_tiles(rows.withColumn("root", rows["item"] % 2), lambda some: some.join(stored, "item"),
                                          partial(character_shingles, n=6), 0.8).collect()
    assert {tuple(sorted(r)) for r in halves} == {(0, 1)}


def test_tiles_return_fewer_links_than_roots():
    """A tile's links join the same roots as all its pairs do, without a pair to spare."""
    draw = np.random.default_rng(9)
    for trial in range(200):
        n = int(draw.integers(2, 40))
        linked = np.triu(draw.random((n, n)) < draw.choice([0.02, 0.1, 0.6]), 1)
        linked |= linked.T
        roots, part = draw.integers(0, n, n) * 7, draw.integers(0, 2, n)
        joined = lambda links: merged(roots.tolist(), links)

        pairs = [(int(roots[a]), int(roots[b])) for a, b in np.argwhere(linked)]
        inside = [(int(roots[a]), int(roots[b])) for a, b in np.argwhere(linked) if part[a] == part[b]]
        own = joining_links(linked & (part[:, None] == part), roots, part, True)
        across = joining_links(linked, roots, part, False)
        assert joined(own) == joined(inside) and joined(own + across) == joined(pairs)
        assert len(own) < len(set(roots.tolist())) and len(across) < len(set(roots.tolist()))
