"""Exact tokenization of whole texts that encodes each different word once.

Sub-word tokenizers that never join pieces across a space give the same ids for
a text as for its words one by one.  Words repeat far more than texts do, so a
worker remembers what it has encoded, by a 64-bit hash of the word.  Texts in
which a cut at the spaces could change the result are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from registrar.llm.hashing import BLOCK, buffer_of, hash_spans

SPACE = 32


def _bytes(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


#: Bytes that may end or begin a white-space character; some end or begin others too.
ENDS_SPACE = _bytes(*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)
BEGINS_SPACE = _bytes(*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3)


class WordMemo:
    """Token ids of texts through a bounded memory of word encodings."""

    #: Words remembered at most, about 40 bytes each.
    most_words = 1_000_000

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, encoded whole."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids that each word has in the middle of a text; words start with their space."""
        return self.encode(words)

    def uncuttable(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Positions in ``data`` that show that their text must be encoded whole."""
        raise NotImplementedError

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the number of each text's ids."""
        many, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for block in blocks(texts):
            word, text, whole = self._words(block)
            sizes = self.size[word].astype(np.int64)
            ends = np.cumsum(sizes)
            ids = self.pool[np.repeat(self.begin[word] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
            count = np.bincount(text, sizes, len(block)).astype(np.int64)
            if whole:
                parts = np.split(ids, np.cumsum(count)[:-1])
                for row, own in whole.items():
                    parts[row], count[row] = np.array(own, np.uint32), len(own)
                ids = np.concatenate(parts)
            many.append(ids)
            counts.append(count)
        return np.concatenate(many), np.concatenate(counts)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        counts = [np.zeros(0, np.int64)]
        for block in blocks(texts):
            word, text, whole = self._words(block)
            count = np.bincount(text, self.size[word], len(block)).astype(np.int64)
            for row, own in whole.items():
                count[row] = len(own)
            counts.append(count)
        return np.concatenate(counts)

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[int, list[int]]]:
        """Of each word its place in the memory and its text; and the ids of texts encoded whole."""
        data, at = buffer_of(texts)
        row_of = lambda places: np.searchsorted(at, places, "right") - 1
        rows = np.unique(row_of(self.uncuttable(data, at))) if len(data) else np.zeros(0, np.int64)
        rows = np.union1d(rows, np.flatnonzero(np.diff(at) > BLOCK)).astype(np.int64)
        whole = dict(zip(rows.tolist(), self.encode(texts.take(pa.array(rows)).to_pylist()) if len(rows) else [], strict=True))
        first = np.append(data == SPACE, True)
        first[at] = True
        starts = np.flatnonzero(first)
        starts, ends = starts[:-1], starts[1:]
        text = row_of(starts)
        if whole:
            keep = ~np.isin(text, rows)
            starts, ends, text = starts[keep], ends[keep], text[keep]
        if len(self.keys) > self.most_words:
            self._forget()
        different, example, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, different)
        new = np.append(self.keys, np.uint64(0))[place] != different
        new |= place == len(self.keys)
        self._learn(different[new], place[new], [data[starts[i] : ends[i]].tobytes().decode() for i in example[new]])
        return np.searchsorted(self.keys, different)[word], text, whole

    def _learn(self, keys: np.ndarray, places: np.ndarray, words: list[str]) -> None:
        found = self.encode_words(words)
        size = np.fromiter(map(len, found), np.int32, len(found))
        self.begin = np.insert(self.begin, places, len(self.pool) + np.cumsum(size) - size)
        self.size = np.insert(self.size, places, size)
        self.keys = np.insert(self.keys, places, keys)
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), np.uint32)])


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about a block of bytes, or of one longer text."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, at = buffer_of(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + BLOCK, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def in_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, about a block of bytes of the text ``column`` at a time.

    The ids of a whole batch, and what is made from them, take several times the room of its texts.
    """
    for batch in batches:
        start = 0
        for texts in blocks(batch[column]):
            yield batch.slice(start, len(texts))
            start += len(texts)


def encode_joined(words: list[str], encode: Callable[[list[str]], list[list[int]]], begins: np.ndarray,
                  together: int = 200) -> list[list[int]]:
    """Ids of words that start with a space, many to a call.

    ``begins`` says which ids start with a space, and so where a word's ids
    begin.  Words with other white space are encoded alone.
    """
    plain = [len(w) > 1 and w[0] == " " and w[1:].split() == [w[1:]] for w in words]
    alone = iter(encode([w for w, p in zip(words, plain, strict=True) if not p]))
    joined = [w for w, p in zip(words, plain, strict=True) if p]
    cut: list[list[int]] = []
    for ids in encode(["".join(joined[i : i + together]) for i in range(0, len(joined), together)]):
        starts = np.flatnonzero(begins[ids]).tolist()
        cut += [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
    apart = iter(cut)
    return [next(apart) if p else next(alone) for p in plain]


class ByteLevel(WordMemo):
    """A byte-level BPE of the tokenizers library, given its JSON.

    No special tokens are added; special strings inside a text become their own
    ids, which is the library's default.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return encode_joined(words, self.encode, self.begins)

    def uncuttable(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        # White space before a space counts with what follows it only if that is white space or the end.
        spaces = np.flatnonzero(data == SPACE)
        last = np.zeros(len(data) + 1, bool)
        last[at[1:]] = True
        first = np.zeros(len(data) + 1, bool)
        first[at] = True
        after = last[spaces + 1] | BEGINS_SPACE[np.append(data, SPACE).astype(np.uint8)[spaces + 1]]
        found = [spaces[after & ~first[spaces] & ENDS_SPACE[data[spaces - 1]]]]
        raw = data.tobytes()
        for special in self.special:
            place = raw.find(special)
            while place >= 0:
                found.append(np.array([place]))
                place = raw.find(special, place + 1)
        return np.concatenate(found)


class Pieces(WordMemo):
    """A sentencepiece model, given its bytes; no begin or end ids are added."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.begins = np.array([piece.startswith("▁") for piece in pieces])
        self.apart = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        # The model puts a space before each text itself.
        return encode_joined([w if w[:1] == " " else " " + w for w in words],
                             lambda texts: self.encode([t[1:] for t in texts]), self.begins)

    def uncuttable(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        if not self.apart:
            return np.arange(len(data))
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        spaces = np.flatnonzero(data == SPACE)
        found = [spaces[edge[spaces] | edge[spaces + 1] | (data[spaces - 1] == SPACE)]]
        mark = np.frombuffer("▁".encode(), np.uint8)
        if len(data) >= 3:
            found.append(np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])))
        return np.concatenate(found)


_memos: dict[bytes, WordMemo] = {}


def memo_of(name: str, definition: bytes) -> WordMemo:
    """This worker's memory for the tokenizer file ``name``: .json or .model."""
    if definition not in _memos:
        _memos[definition] = Pieces(definition) if name.endswith(".model") else ByteLevel(definition.decode())
    return _memos[definition]
