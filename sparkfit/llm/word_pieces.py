"""SentencePiece byte-pair models: whole texts to piece ids and back.

Every prefix of a text has one encoding, so it has one last piece, and that
piece follows the last piece of a shorter prefix. A table therefore needs a
single entry per prefix: an automaton lists the pieces that end there, and the
one that stays apart from its predecessor when the two are encoded together is
the entry. Following the entries back from the end gives the ids.

No piece crosses from a letter into a space, so texts are cut there and words
seen before in a task are not encoded again. A character without a piece of its
own becomes the pieces of its bytes.

A null text counts as empty and has no ids; a row is returned for every row,
repeated ones too; an empty table gives an empty table. All given columns keep
their values, except one already named like the added column, which is replaced.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from sparkfit.llm.blocks import KnownWords, small_batches, text_runs
from sparkfit.sources.tables import table_path

SPACE = "▁"
NEVER = float("inf")
# Stands for the start of a word where the token before another is asked for.
START = -1
# Characters of the words that a task remembers at most.
KNOWN_CHARS = 5_000_000


class Remembered(dict):
    """Results of a function by its argument; when there are too many, all are forgotten."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PieceTable:
    """The pieces of a model, in the order in which they merge, and what is known about them so far."""

    def __init__(self, model: bytes):
        given = SentencePieceProcessor(model_proto=model)
        probe = "ﬁ  é Ⅷ "
        if given.normalize(probe) != (SPACE + probe).replace(" ", SPACE):
            raise ValueError("only models that leave texts as they are can be used: this one rewrites characters")
        self.pieces = [given.id_to_piece(i) for i in range(given.get_piece_size())]
        self.size = len(self.pieces)
        special = {i for i in range(self.size) if given.is_control(i) or given.is_unknown(i) or given.is_byte(i)}
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        # Pieces with a higher score merge first; equal scores merge from the left.
        self.order = {piece: -given.get_score(i) for piece, i in self.ids.items()}
        self.beginnings = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        self.byte_ids = [given.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b"" if given.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])

        # No piece of such a model holds a space behind a letter or sign, or a newline with anything else.
        self.cuts_words = not any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in self.ids)
        words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        self.words = words if self.cuts_words else lambda text: [text]
        self.follow = Remembered(self.ending_pieces, 100_000)
        self.follows = Remembered(lambda token: Remembered(partial(self.stays_apart, token), 10_000), self.size)
        self.grown = Remembered(self.history, 100_000)

    def ending_pieces(self, seen: str) -> tuple[str, list[tuple[int, int, Remembered]]]:
        """One step of the automaton: the longest end of ``seen`` that begins a piece, and the pieces that end here,
        each with its length and the tokens that it is known to follow."""
        while seen and seen not in self.beginnings:
            seen = seen[1:]
        ends = (seen[i:] for i in range(len(seen)))
        found = [(self.ids[end], len(end)) for end in ends if end in self.ids]
        return seen, [(token, length, self.follows[token]) for token, length in found]

    def text_of(self, token: int) -> str:
        """Tokens beyond the last piece stand for characters without a piece."""
        return self.pieces[token] if token < self.size else chr(token - self.size)

    def history(self, token: int) -> tuple[list[tuple[float, str, str]], bool]:
        """How a piece grows from its characters: the order of every merge, with the first and the last part after it;
        and whether it comes out whole."""
        parts, steps = list(self.text_of(token)), []
        while len(parts) > 1:
            order, at = min((self.order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if order == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((order, parts[0], parts[-1]))
        return [*steps, (NEVER, "", "")], len(parts) == 1

    def stays_apart(self, right: int, left: int) -> bool:
        """Whether two tokens, written one after the other, encode as just these two.

        Both grow by their own merges, the earlier in order first; they stay
        apart if no merge across the border ever comes before the next of those.
        """
        if left == START:
            return self.grown[right][1]
        (lefts, left_whole), (rights, right_whole) = self.grown[left], self.grown[right]
        end, start = self.text_of(left)[-1], self.text_of(right)[0]
        i = j = 0
        while left_whole and right_whole:
            across, next_left, next_right = self.order.get(end + start, NEVER), lefts[i][0], rights[j][0]
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                end, i = lefts[i][2], i + 1
            else:
                start, j = rights[j][1], j + 1
        return False

    def encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """The ids of every word. Words that begin like the one before share the table of their beginning."""
        # For every prefix of a word, the last piece of its encoding, and the state of the automaton.
        last, states, earlier = [START], [""], ""
        follow = self.follow
        for word in words:
            same = 0
            for char, other in zip(word, earlier):
                if char != other:
                    break
                same += 1
            del last[same + 1 :], states[same + 1 :]
            seen, earlier = states[-1], word
            for char in word[same:]:
                seen, found = follow[seen + char]
                states.append(seen)
                for token, length, follows in found:
                    if follows[last[-length]]:
                        last.append(token)
                        break
                else:
                    last.append(self.size + ord(char))
            yield self.walk_back(word, last)

    def walk_back(self, word: str, last: list[int]) -> list[int]:
        ids, end = [], len(word)
        while end:
            token = last[end]
            if token < self.size:
                ids.append(token)
                end -= len(self.pieces[token])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode()))
                end -= 1
        return ids[::-1]

    def packed_words(self, words: Iterable[str]) -> Iterator[bytes]:
        """The ids of every word as packed 32-bit integers."""
        return (array("i", ids).tobytes() for ids in self.encode_words(words))

    def encode_texts(self, texts: Iterable[str | None], known: KnownWords) -> list[bytes]:
        """The packed ids of every text; ``known`` holds those of words."""
        split = [self.words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known.learn(set().union(*split))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.texts.__getitem__, ids))
        return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType]:
    kept = df.drop(name)
    return kept, T.StructType([*kept.schema.fields, T.StructField(name, kind)])


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of every whole text, as an array."""
    text_at = docs.drop(ids_col).columns.index(text_col)
    kept, schema = _with_column(docs, ids_col, T.ArrayType(T.IntegerType(), False))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        known = KnownWords(table.packed_words, KNOWN_CHARS)
        for batch in text_runs(batches, text_at):
            packed = table.encode_texts(batch.column(text_at).to_pylist(), known)
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=schema.names)

    return kept.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the ids of every row stand for."""
    ids_at = encoded.drop(text_col).columns.index(ids_col)
    kept, schema = _with_column(encoded, text_col, T.StringType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in small_batches(batches):
            texts = [table.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column(ids_at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file from ``folder``, by default the one named by the variable TOKENIZER_DIR.

    It is read once where the job starts and travels with the tasks. Its size is
    that of the vocabulary, not of the data.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as model:
        return model.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many pieces it has, and digests of its ids and of the text decoded from them."""
    model = read_model()
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model).drop("text"), model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
