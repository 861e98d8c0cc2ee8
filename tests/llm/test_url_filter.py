"""Verdicts on addresses: the rules, cutting names into words, and accuracy on made-up sites."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from registrar.llm.url_filter import LONGEST, fitting_rule, host_of, judge_urls, path_of, segment, split_name, word_counts

RULES = {"org/": "allow", "shop.org/x": "block", "com/fr/": "allow", "de/": "block"}


def test_parts_and_rules(spark):
    cases = {
        "http://A.Shop.ORG/x1?q#f": ("a.shop.org", "/x1", "shop.org/x"),
        "https://shop.org/y//z": ("shop.org", "/y//z", "org/"),
        "http://myorg/": ("myorg", "/", None),
        "//no.scheme.org/": ("", "", None),
        "http://x.org": ("x.org", "", None),
        "http://x.com#/fr/": ("x.com", "", None),
        "ftp://É.com/fr/a://b/c": ("É.com", "/fr/a://b/c", "com/fr/"),
        "": ("", "", None),
    }
    url = F.col("url")
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.select("*", fitting_rule(F.col("host"), F.col("path"), list(RULES)).alias("rule")).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == cases


def test_names_are_cut_at_least_cost():
    costs = {"a": 3.0, "ab": 2.0, "abc": 6.0, "b": 1.5, "bc": 2.5, "ca": 2.0}
    for name in map("".join, itertools.product("abcd", repeat=5)):
        ways = []
        for cuts in itertools.product([False, True], repeat=4):
            edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), 5]
            ways.append(sum(costs.get(name[a:b], 9.0 * (b - a)) for a, b in itertools.pairwise(edges)))
        words = split_name(name, costs, 9.0)
        assert "".join(words) == name
        assert sum(costs.get(w, 9.0 * len(w)) for w in words) == min(ways)


def test_known_words_stay_whole(spark):
    text = spark.createDataFrame([("The alphabet and the roads of Essex " * 50 + "win " * 20,)], "text string")
    names = spark.createDataFrame([("alphabet",), ("casinowin",), ("theroads",), ("q" * 3 * LONGEST,)], "name string")
    words = {r.name: r.words for r in segment(names, word_counts(text)).collect()}
    assert words["alphabet"] == ["alphabet"] and words["casinowin"] == ["casino", "win"] and words["theroads"] == ["the", "roads"]
    assert "".join(words["q" * 3 * LONGEST]) == "q" * 3 * LONGEST


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up sites: good and bad ones run other words together."""
    text = "<p class=x>green river garden music lucky mega win cheap school book tea club daily</p>"
    good = [f"http://{a}{b}.net/en/{i}" for i, (a, b) in enumerate(itertools.permutations(["green", "river", "garden", "music", "school", "book"], 2))]
    bad = [f"http://{a}{b}{c}.net/en/{i}" for i, (a, b, c) in enumerate(itertools.product(["lucky", "mega", "cheap"], ["casino", "poker", "pills"], ["win", "club"]))]
    unseen = ["http://luckymegawin.net/en/7"]  # no known word
    rows = [(i, u, text, "a", 1) for i, u in enumerate(good + bad + unseen)]
    rows += rows[:3] + [(None, None, None, None, None), (500, "", "", "", 0), (501, "http://", None, "a", 1), (502, "http://" + "tea" * 5_000 + ".net/", text, "a", 1)]
    return set(bad + unseen), spark.createDataFrame(rows, "page_id long, url string, html string, host string, site long").repartition(4)


def test_learns_what_bad_sites_say(pages):
    bad, table = pages
    verdicts = judge_urls(table, RULES).withColumn("url", F.concat(F.lit("http://"), "host", "path")).collect()
    assert len(verdicts) == table.count()
    assert {r.url for r in verdicts if r.verdict == "block"} == bad


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
