"""Verdicts on web addresses, by rules and by the words in them.

Site names run words together.  They are cut where a unigram model, counted
over the pages' own texts and addresses, finds the likeliest words.  A
multinomial naive Bayes model then weighs the words of an address.  It learns
from the addresses themselves: those with a word of a known unwanted topic are
its examples of what to block, and so it picks up what else such sites say.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.common import broadcast_if_small, text_of
from registrar.sources.tables import new_output_folder, write_and_reload

#: Words that mark an address as an example of an unwanted site, by topic.
UNWANTED = (
    "adult", "escort", "nude", "porn", "sex", "xxx",
    "bet", "bets", "betting", "casino", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
    "cialis", "pills", "steroids", "viagra",
    "crack", "hack", "keygen", "malware", "phishing", "scam", "spam", "torrent", "warez",
    "ads", "adserver", "clickbait", "popup", "tracker", "tracking",
)
#: The longest word that names are cut into, in letters.
LONGEST = 24
#: Added to every count of a word, so that new words decide nothing.
SMOOTHING = 0.1


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule for an address, or null.

    A rule is a host and the beginning of a path, such as ``example.org/en``.
    It holds for the host and all hosts below it.
    """
    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)

    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def letters(text: Column) -> Column:
    """The runs of letters in a text, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def split_name(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The words of least cost that make up ``name`` (Viterbi).

    A letter in no word costs ``unknown``; such letters in a row make one word.
    """
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[i] + costs[name[i:end]], i) for i in range(max(0, end - LONGEST), end) if name[i:end] in costs]
        cost, i = min([*options, (best[end - 1] + unknown, end - 1)])
        best.append(cost)
        start.append(i)
    words, end, odd = [], len(name), False
    while end:
        word = name[start[end] : end]
        end = start[end]
        if odd and word not in costs:
            words[-1] = word + words[-1]
        else:
            words.append(word)
        odd = word not in costs
    return words[::-1]


def segment(names: DataFrame, counts: DataFrame, known: Sequence[str] = UNWANTED) -> DataFrame:
    """The words of every ``name``: ``name, words``, from different names and ``word, n`` counts.

    Every part of a name that could be a word meets the counts in a join, so
    the vocabulary may be of any size.  Words of ``known`` count as if they
    were one word in ten thousand, if they are rarer.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    unknown = math.log(total) + math.log(100)
    seeds = names.sparkSession.createDataFrame([(w, max(1, total // 10_000)) for w in known], "word string, n long")
    costs = counts.unionByName(seeds).groupBy("word").agg((F.lit(math.log(total)) - F.log(F.max("n").cast("double"))).alias("cost"))
    size = F.length("name")
    parts = names.select("name", F.explode(F.sequence(F.lit(1), size)).alias("at")).select(
        "name", F.explode(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST), size - F.col("at") + 1)),
                                      lambda n: F.substring("name", F.col("at"), n))).alias("word")).distinct()
    found = parts.join(costs, "word").groupBy("name").agg(F.collect_list(F.struct("word", "cost")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["name"].to_pylist(), batch["found"].to_pylist(), strict=True)
            words = [split_name(name, {f["word"]: f["cost"] for f in own or ()}, unknown) for name, own in rows]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(found, "name", "left").mapInArrow(cut, "name string, words array<string>")


def set_apart(host: Column, path: Column) -> Column:
    """The words that an address itself sets apart by hyphens or underscores; others may be several run together."""
    parts = F.filter(F.split(F.concat(host, path), "[./]"), lambda part: part.rlike("[-_]"))
    return F.array_join(parts, " ")


def word_counts(*texts: DataFrame) -> DataFrame:
    """How often each word of up to the longest length occurs in tables of one column: ``word, n``."""
    counts = [t.select(F.explode(letters(F.col(t.columns[0]))).alias("word")).filter(F.length("word").between(2, LONGEST)).groupBy("word").count() for t in texts]
    both = counts[0]
    for more in counts[1:]:
        both = both.unionByName(more)
    return both.groupBy("word").agg(F.sum("count").alias("n"))


def word_weights(words: DataFrame, unwanted: Sequence[str] = UNWANTED) -> tuple[DataFrame, float]:
    """What each word says for blocking, ``word, weight``, and what an address without words has.

    ``words`` has ``site, host, word``: the words of every different address.
    A word counts once for each host, so that large sites don't outvote others.
    """
    spark = words.sparkSession
    marked = words.groupBy("site").agg(F.max(F.col("word").isin(*unwanted)).alias("block"))
    seen = words.join(broadcast_if_small(marked), "site").select("block", "host", "word").distinct()
    seen = write_and_reload(seen, new_output_folder(spark, "site_words"))
    hosts = {r.block: r.n for r in seen.select("block", "host").distinct().groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = seen.groupBy("word").agg(F.count_if("block").alias("bad"), F.count_if(~F.col("block")).alias("good"))
    counts = write_and_reload(counts, new_output_folder(spark, "site_words"))
    size = counts.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).first()
    share = lambda n, all_of: F.log((F.col(n) + SMOOTHING) / (all_of + SMOOTHING * max(size.words, 1)))
    prior = math.log((hosts.get(True, 0) + SMOOTHING) / (hosts.get(False, 0) + SMOOTHING))
    return counts.select("word", (share("bad", size.bad) - share("good", size.good)).alias("weight")), min(prior, 0.0)


def judge_urls(pages: DataFrame, rules: dict[str, str], unwanted: Sequence[str] = UNWANTED,
               id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """Whether to allow or block every address: ``page_id, host, path, rule, verdict, score``.

    ``rules`` map rules such as ``example.org/en`` to ``allow`` or ``block``;
    the longest that fits decides.  Elsewhere an address is blocked if its
    words are likelier in unwanted ones: ``score``, the logarithm of the odds,
    is above 0.  All pages teach the word models, whatever rule they have.

    A null address, or one without ``://``, has an empty host and path and is
    allowed.  Repeated rows and ids are judged alike.  Null texts teach
    nothing.  An empty table gives an empty result.
    """
    spark = pages.sparkSession
    url = text_of(url_col)
    found = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    found = found.withColumns({"names": letters(F.concat_ws(" ", "host", "path")), "apart": set_apart(F.col("host"), F.col("path"))})
    found = write_and_reload(found.withColumn("site", F.xxhash64("host", "names")), new_output_folder(spark, "addresses"))

    sites = write_and_reload(found.select("site", "host", "names").distinct(), new_output_folder(spark, "sites"))
    names = sites.select("site", "host", F.explode("names").alias("name"))
    text = pages.select(F.regexp_replace(text_of(text_col), r"<[^>]*>", " ").alias("text"))
    counts = write_and_reload(word_counts(text, found.select("apart")), new_output_folder(spark, "words"))
    cut = write_and_reload(segment(names.select("name").distinct(), counts, unwanted), new_output_folder(spark, "names"))
    words = names.join(broadcast_if_small(cut), "name").select("site", "host", F.explode("words").alias("word"))
    words = write_and_reload(words, new_output_folder(spark, "site_words"))

    weights, prior = word_weights(words, unwanted)
    scores = words.join(broadcast_if_small(weights), "word").groupBy("site").agg((F.sum("weight") + prior).alias("score"))
    scores = write_and_reload(scores, new_output_folder(spark, "scores"))
    rule = fitting_rule(F.col("host"), F.col("path"), list(rules))
    judged = found.join(broadcast_if_small(scores), "site", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce("score", F.lit(prior)).alias("score"))
    decided = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", decided.alias("verdict"), "score")
