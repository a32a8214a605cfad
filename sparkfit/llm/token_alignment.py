"""Align the tokens that two tokenizers give for the same text.

Both token lists are laid over the text's bytes. Where a token of each ends at
the same offset, the text is cut; between two cuts lies a group of tokens that
cover the same bytes. The common ends come from intersecting the keys of two
dictionaries, end to token number. Inside a group, every pair of tokens whose
bytes overlap is linked.

``align_tokens`` works row by row. ``rate_links`` then counts over all rows how
many hold each linked pair of ids, and tells per row how many of its links are
the most usual ones of their first id.

The first tokenizer is a byte-level rank file, the second a SentencePiece model;
both read the text behind one space. A text that is null or empty, or that one of
them does not give back byte for byte, has no tokens: its counts are 0 and its
groups are ''. A row is returned for every row, repeated ones too; repeated rows
count as rows of their own; an empty table gives an empty table. All given
columns keep their values, except those named like an added one.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.llm.blocks import KnownWords, text_runs
from sparkfit.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from sparkfit.llm.word_pieces import KNOWN_CHARS, SPACE, PieceTable, Remembered, piece_table, read_model
from sparkfit.operators.joins import ROWS_PER_TASK, HotKeys, join_per_key
from sparkfit.session import new_run_dir
from sparkfit.sources.tables import table_path

# Neither tokenizer joins what stands before and behind a space or newline that follows a letter or sign.
WORDS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
LINK = T.StructType([T.StructField(name, T.IntegerType(), False) for name in ("a_id", "b_id", "times")])
ALIGNED = [
    T.StructField("groups", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")],
    T.StructField("links", T.ArrayType(LINK, False)),
]
RATED = ("n_best", "count_sum")


def overlaps(
    a_ids: tuple[int, ...], b_ids: tuple[int, ...], a_lengths: list[int], b_lengths: list[int]
) -> Iterator[tuple[int, int]]:
    """The pairs of tokens that share a byte, of two lists that cover the same bytes and end together only at the end."""
    i = j = 0
    a_end, b_end = a_lengths[a_ids[0]], b_lengths[b_ids[0]]
    while True:
        yield a_ids[i], b_ids[j]
        if a_end == b_end:
            return
        if a_end < b_end:
            i += 1
            a_end += a_lengths[a_ids[i]]
        else:
            j += 1
            b_end += b_lengths[b_ids[j]]


class Aligner:
    """Aligns words, and remembers them for the length of a task."""

    def __init__(self, rank_file: bytes, pieces: PieceTable):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = pieces
        self.a_lengths = [0] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_lengths[rank] = len(token)
        self.b_lengths = list(map(len, pieces.texts))
        self.words = WORDS.findall if pieces.cuts_words else lambda text: [text]
        self.known = KnownWords(self.align_words, KNOWN_CHARS)
        self.linked = Remembered(self.link_group, 100_000)

    def link_group(self, group: tuple[int, ...]) -> tuple[str, bytes]:
        """A group, given as both lists of ids with -1 between them, as text; and the ids of its links, packed."""
        border = group.index(-1)
        a_ids, b_ids = group[:border], group[border + 1 :]
        links = array("i", chain.from_iterable(overlaps(a_ids, b_ids, self.a_lengths, self.b_lengths)))
        return f"{','.join(map(str, a_ids))}|{','.join(map(str, b_ids))}", links.tobytes()

    def align_words(self, words: list[str]) -> Iterator[tuple[str, bytes, int, int] | None]:
        """Per word its groups, its linked ids and the number of its tokens; None if its bytes are lost."""
        for word, b_ids in zip(words, self.pieces.encode_words(word.replace(" ", SPACE) for word in words)):
            if b"".join(map(self.pieces.texts.__getitem__, b_ids)) != word.encode():
                yield None
                continue
            a_ids = self.encoding.encode_ordinary(word)
            # Where tokens end, and how many of them end up to there.
            a_ends = dict(zip(accumulate(map(self.a_lengths.__getitem__, a_ids)), count(1)))
            b_ends = dict(zip(accumulate(map(self.b_lengths.__getitem__, b_ids)), count(1)))
            groups, links, a_from, b_from = [], [], 0, 0
            for end in sorted(a_ends.keys() & b_ends.keys()):
                a_to, b_to = a_ends[end], b_ends[end]
                group, linked = self.linked[(*a_ids[a_from:a_to], -1, *b_ids[b_from:b_to])]
                groups.append(group)
                links.append(linked)
                a_from, b_from = a_to, b_to
            yield ";".join(groups), b"".join(links), len(a_ids), len(b_ids)

    def align_texts(self, texts: Iterable[str | None]) -> Iterator[tuple[str, bytes, int, int]]:
        """The same for whole texts; a text that loses bytes has no tokens."""
        split = [self.words(" " + text) if text else [] for text in texts]
        self.known.learn(set().union(*split))
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                yield "", b"", 0, 0
            else:
                groups, links, n_a, n_b = zip(*found)
                yield ";".join(groups), b"".join(links), sum(n_a), sum(n_b)


def align_tokens(docs: DataFrame, rank_file: bytes, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the aligned groups of every whole text, as ``a1,a2|b1;a3|b2,b3``, and its links.

    ``links`` has one entry per pair of ids, with the number of times it is linked in the text.
    """
    added = [field.name for field in ALIGNED]
    kept = docs.drop(*[name for name in added if name != text_col])
    text_at = kept.columns.index(text_col)
    schema = T.StructType([*kept.schema.fields, *ALIGNED])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(rank_file, piece_table(model))
        for batch in text_runs(batches, text_at):
            groups, sizes, pairs, times = [], [], [], []
            for group, links, n_a, n_b in aligner.align_texts(batch.column(text_at).to_pylist()):
                ids, counts = np.unique(np.frombuffer(links, dtype=np.uint64), return_counts=True)
                groups.append(group)
                sizes.append((n_a, n_b, group.count(";") + 1 if group else 0, len(links) // 8, len(ids)))
                pairs.append(ids)
                times.append(counts)
            columns = np.array(sizes, dtype=np.int64).T
            linked = np.concatenate(pairs).view(np.int32)
            fields = [linked[::2], linked[1::2], np.concatenate(times).astype(np.int32)]
            links = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=[pa.field(f.name, pa.int32(), False) for f in LINK])
            offsets = pa.array(np.concatenate([[0], np.cumsum(columns[4])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(groups, pa.string()), *map(pa.array, columns[:4]), pa.ListArray.from_arrays(offsets, links)],
                names=schema.names,
            )

    return kept.mapInArrow(run, schema)


def rate_links(aligned: DataFrame, links_col: str = "links") -> DataFrame:
    """``aligned`` with two columns more, from how many rows hold each pair of linked ids.

    ``count_sum`` adds up that number over all links of a row; ``n_best`` tells
    how many of its links have the highest number that their first id has with any
    other, ties included. The rows are saved to the shared folder once, as they
    are read twice.
    """
    spark = aligned.sparkSession
    given = [name for name in aligned.columns if name not in RATED]
    folder = new_run_dir(spark, "links")
    aligned.select(
        F.struct(*[F.col(f"`{name}`") for name in given]).alias("given"),
        F.col(f"`{links_col}`").alias("links"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    links = rows.select("row", F.inline("links"))

    links.groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    most = counts.groupBy("a_id").agg(F.max("rows").alias("most"))
    rated = counts.join(most, "a_id").select("a_id", "b_id", "rows", (F.col("rows") == F.col("most")).alias("best"))
    often = counts.where(F.col("rows") > ROWS_PER_TASK)
    hot = HotKeys(often.select("a_id", "b_id", F.ceil(F.col("rows") / ROWS_PER_TASK).cast("int").alias("_salts")), often.count())
    sums = (
        join_per_key(links, rated, ["a_id", "b_id"], counts.count(), hot=hot, salt_by=F.col("row"))
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("rows")).alias("count_sum"),
        )
    )
    return rows.join(sums, "row", "left").select(
        "given.*", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in RATED]
    )


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the size of its alignment, a digest of its groups, and how usual its links are."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    aligned = align_tokens(docs, read_ranks(), read_model()).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
        "links",
    )
    return rate_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
