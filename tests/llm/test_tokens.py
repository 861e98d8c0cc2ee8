"""Token counts, token files and packing against the tokenizer libraries."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from registrar.llm.encoding import in_blocks
from registrar.llm.hashing import BLOCK
from registrar.llm.packing import complete_bins, pack
from registrar.llm.token_counts import count_tokens
from registrar.llm.token_files import EliasFano, read_token_files, write_token_files


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library_and_fill_the_cache(spark, docs, rows, folder, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = Counter((r[0], len((r[1] or "").encode()), len(processor.encode(r[1] or ""))) for r in rows)
    got = count_tokens(docs, model, folder).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected
    assert all(r.over_limit == (r.n_tokens > 4096) for r in got)
    known = spark.read.parquet(folder)
    assert known.count() == known.select("content").distinct().count() == len({r[1] or "" for r in rows})
    assert count_tokens(docs, model, folder).count() == len(rows)
    assert spark.read.parquet(folder).count() == known.count()


def test_counts_of_another_tokenizer_are_kept_apart(docs, rows, folder, tokenizer_dir, encode):
    count_tokens(docs, f"{tokenizer_dir}/piece_bpe_32k.model", folder)
    got = count_tokens(docs, f"{tokenizer_dir}/byte_bpe_50k.json", folder)
    assert Counter((r.doc_id, r.n_tokens) for r in got.collect()) == Counter((r[0], len(encode(r[1]))) for r in rows)


def test_token_files_give_back_all_ids_in_order(spark, docs, rows, folder, tokenizer_dir, encode):
    write_token_files(docs, f"{tokenizer_dir}/byte_bpe_50k.json", folder, end_id=2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter(
        (r[0], np.array([*encode(r[1]), 2], "<u4").tobytes()) for r in rows)
    ends = np.cumsum([len(r.ids) // 4 for r in got])
    assert [r.start for r in got] == [0, *ends[:-1]]


def test_empty_tables_of_tokens(spark, no_docs, folder, tokenizer_dir):
    tokenizer = f"{tokenizer_dir}/byte_bpe_50k.json"
    assert count_tokens(no_docs, tokenizer, f"{folder}/cache").isEmpty()
    write_token_files(no_docs, tokenizer, f"{folder}/ids", end_id=2)
    assert read_token_files(spark, f"{folder}/ids").isEmpty()
    assert pack(no_docs, tokenizer, end_id=0).isEmpty()


@given(st.lists(st.integers(0, 2**40), max_size=300))
def test_elias_fano_returns_every_value(values):
    values = sorted(values)
    head, data = EliasFano.of(np.array(values, np.int64)).parts()
    loaded = EliasFano.load(head, data)
    assert loaded.values().tolist() == values
    assert [loaded.select(i) for i in range(0, len(values), 7)] == values[::7]


def test_elias_fano_needs_little_space():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(EliasFano.of(values).parts()[1]) * 8 < 13 * len(values)


def test_packing_places_every_token_once(docs, rows, tokenizer_dir, encode):
    got = pack(docs, f"{tokenizer_dir}/byte_bpe_50k.json", end_id=0).collect()
    expected = Counter()
    for r in rows:
        ids = [*encode(r[1]), 0]
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        expected.update((r[0], i, a, b - a, crc(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(r.length for r in got) // 2048) + 1


def test_texts_are_encoded_a_block_at_a_time():
    texts = [None, "", *["a word " * 10_000] * 30, "x" * 2 * BLOCK, "end"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    got = list(in_blocks([batch, batch.slice(0, 0), batch.slice(1, 3)], "text"))
    assert [r for part in got for r in part.to_pylist()] == [*batch.to_pylist(), *batch.slice(1, 3).to_pylist()]
    assert all(part.num_rows == 1 or sum(len(t or "") for t in part["text"].to_pylist()) <= BLOCK for part in got)


def fewest_bins(sizes: tuple[int, ...], capacity: int) -> int:
    """The least number of bins, by trying every way to fill the first."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    best = len(sizes)
    for n in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), n):
            if first + sum(rest[i] for i in chosen) <= capacity:
                best = min(best, 1 + fewest_bins(tuple(x for i, x in enumerate(rest) if i not in chosen), capacity))
    return best


@given(st.lists(st.integers(1, 20), max_size=7))
def test_bin_completion_finds_the_fewest_bins(sizes):
    bins = complete_bins(dict(Counter(sizes)), 20)
    used = Counter()
    for lengths, times in bins:
        assert sum(lengths) <= 20
        used.update({size: lengths.count(size) * times for size in set(lengths)})
    assert used == Counter(sizes)
    assert sum(times for _, times in bins) == fewest_bins(tuple(sorted(sizes, reverse=True)), 20)
