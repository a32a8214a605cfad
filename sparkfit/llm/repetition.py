"""Quality rules on repetition, from a suffix array over each document's words.

Sorting all suffixes of a text by their words puts repeats side by side; what
neighbours have in common are the longest-common-prefix intervals, whose
prefixes are the maximal repeated passages. A document is kept if passages of at
least ``LONG_REPEAT`` words cover no more than ``MAX_COVERED`` of its words and
the longest repeat makes up no more than ``MAX_LONGEST`` of them, and if it also
meets the basic rules: at least ``MIN_WORDS`` words, of which at most half lie in
repeated runs of three words.

Many texts are sorted together in one block; each only meets its own suffixes.

Rules: a null or empty text has no words and fails for being short. Every row is
returned, repeated ones too; an empty table gives an empty result. Columns named
like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkfit.llm.blocks import SPACES, TextBlock, blocks, number_strings
from sparkfit.sources.tables import table_path

MIN_WORDS = 50
SHORT_REPEAT = 3
LONG_REPEAT = 10
MAX_COVERED = 0.3
MAX_LONGEST = 0.25

ADDED = {
    "n_words": T.LongType(),
    "word_chars": T.LongType(),
    "n_symbols": T.LongType(),
    "n_dup_lines": T.LongType(),
    "n_repeat_words": T.LongType(),
    "covered": T.DoubleType(),
    "longest_repeat": T.LongType(),
    "base_failed": T.BooleanType(),
    "kept": T.BooleanType(),
}
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def longest_repeats(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Per word, the length of the longest passage from there on that stands elsewhere in the same text.

    Suffixes are sorted by their first 1, 2, 4, ... words, each time only within
    groups that are still tied. The ranks of every step are kept; the length that
    two neighbours share is read from them, largest step first.
    """
    n = len(words)
    if not n:
        return np.zeros(0, dtype=np.int64)
    keys = doc * (words.max() + 1) + words
    rank = np.zeros(n, dtype=np.int64)
    tied, width = np.arange(n), 1
    steps = []
    while len(tied):
        order = np.argsort(keys, kind="stable")
        tied, keys, old = tied[order], keys[order], rank[tied[order]]
        place = np.arange(len(tied))
        new_group = np.append(True, old[1:] != old[:-1])
        new_tie = np.append(True, keys[1:] != keys[:-1])
        rank[tied] = old + np.maximum.accumulate(np.where(new_tie, place, 0)) - np.maximum.accumulate(
            np.where(new_group, place, 0)
        )
        steps.append(rank.astype(np.int32))
        alone = new_tie & np.append(new_tie[1:], True)
        tied = np.sort(tied[~alone])
        beyond = np.minimum(tied + width, n - 1)
        inside = (tied + width < n) & (doc[beyond] == doc[tied])
        keys = rank[tied] * (n + 1) + np.where(inside, rank[beyond] + 1, 0)
        width *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(steps[0][left] == steps[0][right])
    left, right = left[near], right[near]
    shared = np.zeros(len(near), dtype=np.int64)
    for power in range(len(steps) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = (a < n) & (b < n)
        a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
        same = inside & (doc[a] == doc[left]) & (doc[b] == doc[left]) & (steps[power][a] == steps[power][b])
        shared[same] += 1 << power
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, left, shared)
    np.maximum.at(longest, right, shared)
    return longest


def covered_words(longest: np.ndarray, at_least: int, length: int | None = None) -> np.ndarray:
    """Which words lie in a repeated passage of ``at_least`` words (or in its first ``length`` words)."""
    starts = np.flatnonzero(longest >= at_least)
    edges = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(
        starts + (length or longest[starts]), minlength=len(longest) + 1
    )
    return np.cumsum(edges[:-1]) > 0


def repetition_measures(block: TextBlock) -> list[np.ndarray]:
    """The columns of ``ADDED`` for every text of the block."""
    n_docs, n_words = block.n_docs, block.n_words
    words, _ = block.distinct_words()
    longest = longest_repeats(words, block.doc)

    def words_in(covered: np.ndarray) -> np.ndarray:
        return np.bincount(block.doc[covered], minlength=n_docs)

    data, lengths, line_doc = block.lines()
    lines, _ = number_strings(data, lengths)
    worded = np.bincount(np.repeat(np.arange(len(lengths)), lengths), ~SPACES[data], len(lengths)) > 0
    _, first = np.unique(line_doc * (lines.max(initial=0) + 1) + lines, return_index=True)
    worded[first] = False

    n_repeat = words_in(covered_words(longest, SHORT_REPEAT, SHORT_REPEAT))
    covered = words_in(covered_words(longest, LONG_REPEAT)) / np.maximum(n_words, 1)
    most = np.zeros(n_docs, dtype=np.int64)
    np.maximum.at(most, block.doc, longest)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    kept = ~failed & (covered <= MAX_COVERED) & (most <= MAX_LONGEST * n_words)
    return [
        n_words,
        block.sums(block.inside & ((block.data & 0xC0) != 0x80)),
        block.sums(SYMBOLS[block.data]),
        np.bincount(line_doc[worded], minlength=n_docs),
        n_repeat,
        covered,
        most,
        failed,
        kept,
    ]


def apply_repetition_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``ADDED``."""
    given = docs.drop(*[name for name in ADDED if name != text_col])
    schema = T.StructType([*given.schema.fields, *[T.StructField(*column) for column in ADDED.items()]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, text_col):
            measures = [pa.array(values) for values in repetition_measures(block)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *measures], names=[*rows.schema.names, *ADDED])

    return given.mapInArrow(run, schema)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of words, symbols, repeated lines and repeated words, and the rules' verdict."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return apply_repetition_rules(docs).drop("text")
