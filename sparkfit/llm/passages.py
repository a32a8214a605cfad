"""Removing passages that repeat across documents, by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words. Each window has a minimiser, the pair
of neighbouring words in it that hashes lowest. Consecutive windows of a text
that share a minimiser travel as one packed string to the minimiser's bucket,
where all windows with the same words meet; sorting them there shows exactly
which documents hold them. A word goes if a window over it also stands in a
document with a smaller identifier, so the first document keeps its passages.

Frequent passages do not pile up in a bucket. Word pairs that occur far more
often than others are found first, from counts in ``SLOTS`` slots, and rank last
as minimisers, so windows that reach beyond a common passage are spread by the
words around it. Windows that repeat within a task's block of documents are
settled there, and only the smallest identifier's copy travels. What a block sends
to one part of the shuffle is compressed together, as overlapping runs hold the
same words several times.

Rules: a null text has no words; a text shorter than a window keeps them all. A
null identifier counts as smallest. Rows that share an identifier do not remove
each other's words. Every row is returned; an empty table gives an empty result.
Columns named like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.llm.blocks import TextBlock, blocks, mixed, string_hashes
from sparkfit.llm.columns import keeps_columns
from sparkfit.session import new_run_dir, settings
from sparkfit.sources.tables import table_path

WINDOW = 13
SLOTS = 1 << 14
FREQUENT = 4
BLOCK_BYTES = 4_000_000
ADDED = {"n_words": T.LongType(), "n_removed": T.LongType(), "kept_text": T.StringType()}
STEP = np.uint64(0x100000001B3)
# The packed windows are larger than the texts: their shuffle files go as soon as the ranges are written.
# A packet holds many windows, so a task is given few at once.
WHILE_SETTLING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}
TRAVELLING = "_bucket int, _id bigint, _row int, _start int, _stop int, _words binary"


def word_pairs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its exact number in the block, its hash, and the hash of it with the next word."""
    ids, distinct = block.distinct_words()
    words = mixed(string_hashes(distinct))[ids]
    return ids, words, mixed(words * STEP + np.append(words[1:], np.uint64(0)))


def slot_of(pairs: np.ndarray) -> np.ndarray:
    return (pairs % np.uint64(SLOTS)).astype(np.int64)


def bucket_of(minimisers: np.ndarray) -> pa.Array:
    """A short bucket number; minimisers that share it merely share a bucket."""
    return pa.array((minimisers >> np.uint64(32)).astype(np.uint32).view(np.int32))


def windows(block: TextBlock) -> np.ndarray:
    """The first words of all windows; none reaches into another text."""
    starts = np.arange(len(block.starts) - WINDOW + 1)
    return starts[starts + WINDOW <= block.first_word[1:][block.doc[: len(starts)]]] if len(starts) > 0 else starts[:0]


def minimisers(pairs: np.ndarray, frequent: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per window its lowest pair, frequent pairs last."""
    ranked = (pairs >> np.uint64(1)) | (frequent[slot_of(pairs)].astype(np.uint64) << np.uint64(63))
    span = 1
    while span * 2 < WINDOW:
        ranked[:-span] = np.minimum(ranked[:-span], ranked[span:])
        span *= 2
    return np.minimum(ranked[starts], ranked[starts + WINDOW - 1 - span])


def repeated_from_smaller(ids: np.ndarray, words: np.ndarray, starts: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """Which windows also stand in a row of this block with a smaller identifier."""
    keys = np.zeros(len(starts), dtype=np.uint64)
    for i in range(WINDOW):
        keys = keys * STEP + words[starts + i]
    while len(starts):
        order = np.lexsort([holder, keys])
        heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        first = np.empty(len(order), dtype=np.int64)
        first[order] = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
        later = np.flatnonzero(holder > holder[first])
        if all((ids[starts[later] + i] == ids[starts[first[later]] + i]).all() for i in range(WINDOW)):
            break
        # Different windows share a hash: number them by their words instead.
        keys = np.unique(ids[starts[:, None] + np.arange(WINDOW)], axis=0, return_inverse=True)[1].ravel()
    found = np.zeros(len(starts), dtype=bool)
    if len(starts):
        found[later] = True
    return found


def runs(starts: np.ndarray, *labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut windows into runs of neighbours with equal labels; returns each run's first and last index."""
    if not len(starts):
        return starts, starts
    new = np.append(True, starts[1:] != starts[:-1] + 1)
    for label in labels:
        new[1:] |= label[1:] != label[:-1]
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(starts)) - 1


def _ranges(rows: pa.RecordBatch, row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Settled ranges of words, as rows that need no bucket and are spread evenly."""
    given = rows.select(["_id", "_row"]).take(pa.array(row))
    spread = mixed(start.astype(np.uint64) + given.column("_row").to_numpy().astype(np.uint64) * STEP)
    columns = [bucket_of(spread), *given.columns, pa.array(start, pa.int32()), pa.array(stop, pa.int32())]
    names = ["_bucket", "_id", "_row", "_start", "_stop", "_words"]
    return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(row), pa.binary())], names=names)


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, dtype=np.int64)
    for _, block in blocks(batches, "_text", BLOCK_BYTES):
        counts += np.bincount(slot_of(word_pairs(block)[2]), minlength=SLOTS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), pa.array(counts)], names=["slot", "n"])


def _sent(rows: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """One row per part of the shuffle, which holds everything that a block sends there, compressed together."""
    part = rows.column("_bucket").to_numpy().view(np.uint32) % np.uint32(parts)
    order = np.argsort(part, kind="stable")
    rows, part = rows.take(pa.array(order)), part[order]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
    packets = []
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(part)]):
        packet = pa.BufferOutputStream()
        with pa.ipc.new_stream(packet, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows.slice(a, b - a))
        packets.append(packet.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(part[first], pa.int32()), pa.array(packets, pa.binary())], names=["part", "packet"])


def _received(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packet in batch.column("packet"):
            yield from pa.ipc.open_stream(packet.as_buffer())


def _pack(frequent: np.ndarray, parts: int):
    """Settle what repeats within a block, and pack the other windows for their buckets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, "_text", BLOCK_BYTES):
            ids, words, pairs = word_pairs(block)
            starts = windows(block)
            if not len(starts):
                continue
            doc = block.doc[starts]
            holder = rows.column("_id").to_numpy(zero_copy_only=False)[doc]
            settled = repeated_from_smaller(ids, words, starts, holder)
            first, last = runs(starts[settled], doc[settled])
            at, row = starts[settled] - block.first_word[doc[settled]], doc[settled]
            done = _ranges(rows, row[first], at[first], at[last] + WINDOW)

            open_, lowest = starts[~settled], minimisers(pairs, frequent, starts)[~settled]
            first, last = runs(open_, block.doc[open_], lowest)
            begin, end = open_[first], open_[last] + WINDOW
            data = block.data.tobytes()
            texts = [data[a:b] for a, b in zip(block.starts[begin].tolist(), block.ends[end - 1].tolist())]
            row = block.doc[begin]
            # The words tell where a run stops.
            packed = _ranges(rows, row, begin - block.first_word[row], np.zeros_like(begin))
            packed = packed.set_column(0, "_bucket", bucket_of(mixed(lowest[first])))
            packed = packed.set_column(5, "_words", pa.array(texts, pa.binary()))
            yield _sent(pa.concat_batches([done, packed]), parts)

    return run


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket so that no bucket is cut, a few megabytes at a time."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        size += batch.nbytes
        buckets = batch.column("_bucket").to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if size >= BLOCK_BYTES and (cut or (waiting and waiting[-1].column("_bucket")[-1].as_py() != buckets[0])):
            yield pa.concat_batches([*waiting, batch.slice(0, cut)])
            waiting, size = [], 0
            batch = batch.slice(cut)
        waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, the ranges of words whose windows a smaller identifier also holds."""
    columns = ["_id", "_row", "_start", "_stop"]
    for batch in _whole_buckets(batches):
        packed = pa.compute.is_valid(batch.column("_words"))
        yield batch.filter(pa.compute.invert(packed)).select(columns)
        batch = batch.filter(packed)
        for rows, block in blocks([batch], "_words", max(batch.nbytes, 1)):
            ids, words, _ = word_pairs(block)
            starts = windows(block)
            row = block.doc[starts]
            found = repeated_from_smaller(ids, words, starts, rows.column("_id").to_numpy()[row])
            starts, row = starts[found], row[found]
            first, last = runs(starts, row)
            at = starts - block.first_word[row] + rows.column("_start").to_numpy()[row]
            yield _ranges(rows, row[first], at[first], at[last] + WINDOW).select(columns)


def _cut(given: list[str], text_col: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, text_col):
            edges = np.zeros(len(block.starts) + 1, dtype=np.int64)
            ranges = rows.column("_ranges")
            row = pa.compute.list_parent_indices(ranges).to_numpy()
            flat = ranges.flatten()
            for name, sign in (("_start", 1), ("_stop", -1)):
                np.add.at(edges, block.first_word[row] + flat.field(name).to_numpy(zero_copy_only=False), sign)
            removed = np.cumsum(edges[:-1]) > 0
            kept = np.flatnonzero(~removed)
            data = block.data.tobytes()
            words = [data[a:b] for a, b in zip(block.starts[kept].tolist(), block.ends[kept].tolist())]
            cuts = np.searchsorted(kept, block.first_word).tolist()
            texts = [b" ".join(words[a:b]).decode() for a, b in zip(cuts, cuts[1:])]
            n_removed = np.bincount(block.doc[removed], minlength=block.n_docs)
            added = [pa.array(block.n_words), pa.array(n_removed), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*rows.select(given).columns, *added], names=[*given, *ADDED])

    return run


@keeps_columns
def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words that stay joined by spaces."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    smallest = F.lit(-(2**63))
    rows = docs.withColumns(
        {"_text": text, "_id": F.coalesce(F.col(id_col).cast("long"), smallest), "_row": F.hash(text)}
    )
    counted = rows.select("_text").mapInArrow(_count_pairs, "slot bigint, n bigint")
    counts = np.zeros(SLOTS)
    for slot, n in counted.groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    frequent = counts > FREQUENT * counts.mean()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = rows.select("_id", "_row", "_text").mapInArrow(_pack(frequent, parts), "part int, packet binary")
    received = packed.repartitionById(parts, F.col("part")).mapInArrow(_received, TRAVELLING)
    settled = received.sortWithinPartitions("_bucket").mapInArrow(
        _settle, "_id bigint, _row int, _start int, _stop int"
    )
    folder = new_run_dir(spark, "ranges")
    with settings(spark, WHILE_SETTLING):
        settled.write.parquet(folder)
    ranges = spark.read.parquet(folder).distinct().groupBy("_id", "_row").agg(
        F.collect_list(F.struct("_start", "_stop")).alias("_ranges")
    )
    given = [name for name in docs.columns if name not in ADDED]
    schema = T.StructType([*docs.select(given).schema.fields, *[T.StructField(*column) for column in ADDED.items()]])
    joined = rows.join(ranges, ["_id", "_row"], "left")
    none = F.array().cast("array<struct<_start:int,_stop:int>>")
    return joined.select(*given, F.coalesce("_ranges", none).alias("_ranges")).mapInArrow(_cut(given, text_col), schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it has and loses, and a digest of the words that stay."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
