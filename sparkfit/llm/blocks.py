"""Whole texts as flat byte arrays, so that NumPy handles many documents at once inside a task.

Words are the runs of bytes other than space and the control characters tab to
carriage return. UTF-8 never uses those bytes inside a longer character, so
words can be found in the encoded text directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
NEWLINE = 0x0A

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut record batches into runs of whole rows holding about ``max_bytes`` of text each.

    A longer text gets a block of its own. A null text counts as empty.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[first] : offsets[last]]
            yield batch.slice(first, last - first), TextBlock(data, offsets[first : last + 1] - offsets[first])
            first = last


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that results are handed on before they pile up."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_runs(batches: Iterable[pa.RecordBatch], text_at: int, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows whose texts hold about ``max_bytes`` together; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] - sizes[first] + max_bytes, side="right"))
            last = max(last, first + 1)
            yield batch.slice(first, last - first)
            first = last


class KnownWords(dict):
    """Results per word, made for many new words at once, in alphabetical order.

    When the words hold too many characters together, all are forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], max_chars: int):
        super().__init__()
        self.compute, self.max_chars, self.chars = compute, max_chars, 0

    def learn(self, words: set[str]) -> None:
        new = words - self.keys()
        size = sum(map(len, new))
        if self.chars + size > self.max_chars:
            self.clear()
            new, self.chars, size = words, 0, sum(map(len, words))
        self.chars += size
        new = sorted(new)
        self.update(zip(new, self.compute(new)))


class TextBlock:
    """Consecutive texts: their bytes, and the offset at which each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.n_docs = len(offsets) - 1
        inside = ~SPACES[data]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        lasts = edges[1:] - 1
        ends[lasts] = inside[lasts]
        self.inside = inside
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.doc = self.doc_of(self.starts)
        self.first_word = np.searchsorted(self.starts, offsets)
        self.n_words = np.diff(self.first_word)

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Per text, the sum of a number given for every byte."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def distinct_words(self) -> tuple[np.ndarray, pa.Array]:
        """An id per word, equal exactly for equal words, and the words that the ids number."""
        return number_strings(self.data[self.inside], self.ends - self.starts)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash per word, the same for equal words in every task."""
        ids, words = self.distinct_words()
        return string_hashes(words)[ids]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes without newlines, the length of every line, and the text it belongs to.

        A text has one line more than it has newlines, so an empty one has an empty line.
        """
        text = np.insert(self.data, self.offsets[1:], NEWLINE)
        ends = np.flatnonzero(text == NEWLINE)
        doc = np.searchsorted(self.offsets[1:] + np.arange(self.n_docs), ends)
        return text[text != NEWLINE], np.diff(ends, prepend=-1) - 1, doc


def number_strings(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number strings that lie one after the other in ``data``: equal strings get equal ids."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    strings = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    )
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: close inputs give unrelated outputs."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string that depends on its bytes alone, the same in every task."""
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int64)[strings.offset : strings.offset + len(strings) + 1]
    lengths = np.diff(offsets)
    out = mixed(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    data = np.frombuffer(strings.buffers()[2] or b"", dtype=np.uint8)
    order = np.argsort(lengths, kind="stable")
    short = np.searchsorted(lengths[order], 64, side="right")
    todo, at = order[:short], 0
    while len(todo):
        todo = todo[np.searchsorted(lengths[todo], at, side="right") :]
        out[todo] = mixed(out[todo] * np.uint64(257) + data[offsets[todo] + at].astype(np.uint64)) if len(todo) else 0
        at += 1
    for i in order[short:]:
        text = data[offsets[i] : offsets[i + 1]].astype(np.uint64)
        out[i] = np.bitwise_xor.reduce(mixed(text + np.arange(len(text), dtype=np.uint64) * np.uint64(256)))
    return out
