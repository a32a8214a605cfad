"""Byte-level BPE: whole texts to token ids and back.

Words repeat across a corpus, so merges are replayed over the distinct words of
many documents at once. An inverted index lists, for every token pair that can
merge, the positions at which it stands; merges are applied in rank order, and
each one refreshes only the pairs that touch it.

Ids are packed as little-endian unsigned 32-bit integers, the form in which
token files are usually stored. A null text encodes as an empty one, a row is
returned for every row (repeated ones too), an empty table gives an empty
table, and columns already named like an output column are replaced.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.llm.blocks import small_batches
from sparkfit.sources.tables import table_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bounds on what a task holds at once: remembered words, bytes replayed together, characters split together.
KNOWN_WORDS = 150_000
REPLAY_BYTES = 1_000_000
GROUP_CHARS = 2_000_000


class MergeTable:
    """The tokens of a rank file, and the pairs of tokens that merge into another."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self.ranks.values()) + 1
        self.tokens: list[bytes] = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {
            left * (self.size + 1) + right: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        }
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair merges into, or -1."""
        wanted = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The packed token ids of every word, which must not be empty."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        n = len(data)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths)
        token = np.append(self.byte_ids[data], self.size)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], before[ends - lengths] = n, n
        rank = np.append(self.merge_ranks(token[:-1], token[after[:-1]]), -1)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(positions: np.ndarray) -> None:
            found = rank[positions]
            order = np.argsort(found, kind="stable")
            positions, found = positions[order], found[order]
            cuts = np.flatnonzero(np.diff(found, prepend=-1))
            for r, start, stop in zip(found[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(found)]):
                if r in index:
                    index[r].append(positions[start:stop])
                else:
                    index[r] = [positions[start:stop]]
                    heapq.heappush(waiting, r)

        enter(np.flatnonzero(rank >= 0))
        while waiting:
            r = heapq.heappop(waiting)
            listed = index.pop(r)
            at = listed[0] if len(listed) == 1 else np.unique(np.concatenate(listed))
            at = at[rank[at] == r]
            if len(at) > 1 and (chained := after[at[:-1]] == at[1:]).any():
                # In a run of overlapping pairs, the first, third, fifth ... merge.
                heads = np.flatnonzero(np.append(True, ~chained))
                at = at[(np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))) % 2 == 0]
            if not len(at):
                continue
            right = after[at]
            beyond = after[right]
            token[at], rank[right], token[right] = r, -1, -1
            after[at], before[beyond] = beyond, at
            left = before[at]
            touched = np.concatenate([at, left[left < n]])
            rank[touched] = self.merge_ranks(token[touched], token[after[touched]])
            live = touched[rank[touched] >= 0]
            if len(live):
                enter(live)
        kept = token[:-1] >= 0
        packed = token[:-1][kept].astype("<u4").tobytes()
        stops = (np.cumsum(kept)[ends - 1] * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]


@functools.lru_cache(maxsize=1)
def merge_table(rank_file: bytes) -> MergeTable:
    return MergeTable(rank_file)


class TextEncoder:
    """Encodes texts in groups and remembers the words it has seen, up to a bound."""

    def __init__(self, table: MergeTable):
        self.table, self.known = table, {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def learn(self, words: Iterable[str]) -> None:
        parts: dict[str, bytes] = {}
        size = 0
        for word in words:
            data = word.encode()
            if (rank := self.table.ranks.get(data)) is not None:
                self.known[word] = rank.to_bytes(4, "little")
                continue
            parts[word] = data
            size += len(data)
            if size >= REPLAY_BYTES:
                self.known.update(zip(parts, self.table.replay(list(parts.values()))))
                parts, size = {}, 0
        if parts:
            self.known.update(zip(parts, self.table.replay(list(parts.values()))))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The packed ids of every text, in order."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            text = text.as_py() or ""
            group.append(self.split(text))
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(set().union(*group).difference(self.known))
        for words in group:
            yield b"".join(map(self.known.__getitem__, words))


def _with_binary(df: DataFrame, name: str) -> tuple[DataFrame, T.StructType]:
    """``df`` without a column of that name, and its schema with a binary one at the end."""
    kept = df.drop(name)
    return kept, T.StructType([*kept.schema.fields, T.StructField(name, T.BinaryType())])


def _appended(batch: pa.RecordBatch, name: str, values: Iterable[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(values, pa.binary())], names=[*batch.schema.names, name]
    )


def encode_texts(docs: DataFrame, rank_file: bytes, text_col: str = "text", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with ``ids``: the packed token ids of every whole text.

    With ``decoded_col``, that column gets the bytes that the ids stand for, as
    ``decode_ids`` gives them, without another pass over the rows.
    """
    kept, schema = _with_binary(docs, "ids")
    if decoded_col:
        schema = schema.add(decoded_col, T.BinaryType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words it remembers go when the task ends, as worker processes outlive tasks.
        encoder = TextEncoder(merge_table(rank_file))
        for batch in small_batches(batches):
            encoded = _appended(batch, "ids", encoder.encode(batch.column(text_col)))
            yield _decoded(encoded, "ids", decoded_col, encoder.table) if decoded_col else encoded

    return kept.mapInArrow(run, schema)


def _decoded(batch: pa.RecordBatch, ids_col: str, name: str, table: MergeTable) -> pa.RecordBatch:
    ids = (np.frombuffer(x.as_py() or b"", dtype="<u4").tolist() for x in batch.column(ids_col))
    return _appended(batch, name, (b"".join(map(table.tokens.__getitem__, x)) for x in ids))


def decode_ids(encoded: DataFrame, rank_file: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the packed ids stand for."""
    kept, schema = _with_binary(encoded, "decoded")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield _decoded(batch, ids_col, "decoded", merge_table(rank_file))

    return kept.mapInArrow(run, schema)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file from ``folder``, by default the one named by the variable TOKENIZER_DIR.

    It is read once where the job starts and travels with the tasks, so the
    executors need no copy. Its size is that of the vocabulary, not of the data.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as ranks:
        return ranks.read()


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many tokens it has, and digests of its ids and of the text decoded from them."""
    ranks = read_ranks()
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return encode_texts(docs, ranks, decoded_col="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
