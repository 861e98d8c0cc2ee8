"""A small corpus with the oddities that every corpus operator must survive."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def prose(draw: random.Random, words: int) -> str:
    """Made-up sentences for the tests."""
    stock = [f"{a}{b}{c}" for a in ("ba", "do", "ri", "mu", "ke", "öst") for b in ("lan", "ter", "vis", "mor") for c in ("", "en", "ig", "á")]
    sentences = []
    while words > 0:
        size = min(words, draw.randint(6, 14))
        sentences.append(" ".join(draw.choices(stock, k=size)).capitalize() + ".")
        words -= size
    lines = [" ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)]
    return "\n".join(lines)


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Documents with copies, near copies, a very long text, odd white space, nulls and ties."""
    draw = random.Random(7)
    texts: list[str | None] = [prose(draw, draw.randint(20, 300)) for _ in range(60)]
    texts += texts[:5] + [texts[5].replace("Balan", "Other")] + [texts[6] + " One more sentence."]
    for _ in range(12):  # a chain of versions, each a few words from the last
        words = texts[7 if len(texts) == 67 else -1].split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, None, "", "", " ", "\n\n", "one", "ONE two", " odd space \t x  y ", "<|endoftext|> inside ▁ text",
              "tab\tand  two spaces ", " leads", "😀 emoji 👩‍👩‍👧 and é", "word " * 30, prose(draw, 40_000), "x" * 70_000]
    sources = ["web", "news", "forum", None, "Web", "écrit"]
    made = [(i, text, ("en", "de", None)[i % 3], sources[0 if i % 3 else i % 6], 1, "a", "b") for i, text in enumerate(texts)]
    return [*made, made[3], made[3], (None, "no id at all", "en", "web", None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")
