"""Near-duplicate documents by Order MinHash.

A document's k-mers are its runs of five words, each labelled with how often it
occurred before. Every sketch takes the two k-mers that hash lowest and keeps
them in text order, so documents share a sketch only if they agree on the
k-mers and on their order, which follows edit similarity. Texts that share any
sketch are a bucket, and each is compared in full with two central texts of it: a banded
alignment chains the labelled k-mers that both texts hold in the same order, and
a pair is linked if the chain makes up 0.8 or more of the k-mers of both.
Linked texts, and texts linked through others, form a class.

That gives two pairs per text of a bucket, and exact copies count as one text,
so large groups stay linear. Where it leaves a bucket in several classes, as
with texts that fill in one template, a second search finds every further pair
that can reach the similarity: such texts share one of their rarest k-mers.
Pairs that are in one class by then need no comparison. The band follows from
the threshold: alignments that leave it cannot reach the similarity.

Rules: a null text counts as empty; equal texts share a class, empty ones too.
A text of fewer than five words is one k-mer. The document with the smallest
identifier of a class stays (a null identifier counts as smallest, equal ones
are ordered by where the row lies), exactly one row per class. An empty table
gives an empty result. Columns named like an added one are replaced.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.llm.blocks import TextBlock, blocks, mixed
from sparkfit.llm.columns import keeps_columns
from sparkfit.llm.exact_copies import with_locator
from sparkfit.session import new_run_dir
from sparkfit.sources.tables import table_path

K = 5
SKETCHES = 16
SIMILARITY = 0.8
ADDED = ("class_id", "class_size", "kept")
LARGEST = np.uint64(2**64 - 1)
ROUND_GROWTH = 16
LOOK_BACK = 16


def labelled_kmers(block: TextBlock, k: int = K) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-mers of the texts, each unique within its text, and the text each belongs to."""
    words = mixed(block.word_hashes())
    spare = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    last = block.first_word[1:][block.doc]
    left = last - np.arange(len(words))
    kmers = np.zeros(len(words), dtype=np.uint64)
    for i in range(k):
        kmers = kmers * np.uint64(0x100000001B3) + np.where(left > i, spare[i : i + len(words)], np.uint64(i))
    kept = (left >= k) | (np.arange(len(words)) == block.first_word[:-1][block.doc])
    kmers, doc = mixed(kmers[kept]), block.doc[kept]
    # Number repeats: sorting by text and k-mer puts equal ones side by side in text order.
    keys = kmers ^ mixed(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    earlier = np.empty(len(order), dtype=np.uint64)
    earlier[order] = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    repeated = earlier > 0
    kmers[repeated] = mixed(kmers[repeated] + earlier[repeated])
    return kmers, doc


def order_sketches(kmers: np.ndarray, doc: np.ndarray, n_docs: int, sketches: int = SKETCHES) -> np.ndarray:
    """``sketches`` hashes per text: of its two lowest k-mers under each hash function, in text order."""
    out = np.zeros((n_docs, sketches), dtype=np.uint64)
    if not len(kmers):
        return out
    heads = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    counts = np.diff(np.append(heads, len(doc)))
    for i in range(sketches):
        odd = mixed(np.array([i + 1], dtype=np.uint64)) | np.uint64(1)
        values = kmers * odd
        picked = []
        for _ in range(2):
            low = np.minimum.reduceat(values, heads)
            at = np.flatnonzero(values == np.repeat(low, counts))
            at = at[np.searchsorted(at, heads)]
            picked.append(at)
            values[at] = LARGEST
        first, second = np.minimum(*picked), np.maximum(*picked)
        out[doc[heads], i] = mixed(kmers[first] * np.uint64(3) + mixed(kmers[second] + np.uint64(i)))
    return out


def chained_similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Share of labelled k-mers that ``a`` and ``b`` hold in the same order, within the band."""
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = int((1 - threshold) * (len(a) + len(b))) + 1
    near = np.abs(at_a - at_b) <= band
    chain = at_b[near][np.argsort(at_a[near])]
    if len(chain) and (np.diff(chain) < 0).any():
        ends: list[int] = []
        for x in chain.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        length = len(ends)
    else:
        length = len(chain)
    return length / max(1, len(a) + len(b) - length)


def _sketch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, block in blocks(batches, "_text"):
        sketches = order_sketches(*labelled_kmers(block), block.n_docs)
        has_words = pa.array(block.n_words == 0)
        values = pa.FixedSizeListArray.from_arrays(pa.array(sketches.ravel().view(np.int64)), SKETCHES)
        kept = pa.RecordBatch.from_arrays(
            [rows.column("_node"), values.cast(pa.list_(pa.int64()))], names=["_node", "_sketches"]
        )
        yield kept.filter(pa.compute.invert(has_words))


def _linked_pairs(threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                rows = batch.slice(first, 64)
                sides = []
                for column in ("_text_a", "_text_b"):
                    kmers = []
                    for _, block in blocks([rows], column):
                        found, doc = labelled_kmers(block)
                        kmers += np.split(found, np.searchsorted(doc, np.arange(1, block.n_docs)))
                    sides.append(kmers)
                linked = [chained_similarity(a, b, threshold) >= threshold for a, b in zip(*sides)]
                yield rows.select(["_a", "_b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _saved(df: DataFrame, label: str) -> DataFrame:
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected(links: DataFrame) -> DataFrame:
    """``_node, _root`` for every linked node: the smallest node it is connected to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node next to it. Only
    minima are gathered per node, so a node may have any number of links.
    """
    links = _saved(links.select(F.greatest("_a", "_b").alias("_u"), F.least("_a", "_b").alias("_v")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("_v", "_u"))
        lowest = both.groupBy("_u").agg(F.min("_v").alias("_low")).select("_u", F.least("_u", "_low").alias("_low"))
        larger = both.where("_v > _u").join(lowest, "_u").select(F.col("_v").alias("_u"), F.col("_low").alias("_v"))
        larger = larger.distinct()
        lowest = larger.groupBy("_u").agg(F.min("_v").alias("_low"))
        smaller = larger.join(lowest, "_u")
        links = smaller.where("_v <> _low").select(F.col("_v").alias("_u"), F.col("_low").alias("_v"))
        links = _saved(links.union(smaller.select("_u", "_low")).distinct(), "links")
        reached = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("_u", "_v").cast("decimal(38,0)"))).first()
        if reached == state:
            return links.toDF("_node", "_root")
        state = reached


def shared_buckets(sketched: DataFrame) -> DataFrame:
    """``_i, _sketch, _node, _docs``: the texts of every bucket that holds more than one."""
    buckets = sketched.groupBy("_i", "_sketch").agg(
        F.min("_node").alias("_low"), F.max("_node").alias("_high"), F.count(F.lit(1)).alias("_docs")
    )
    shared = sketched.join(buckets.where("_low < _high"), ["_i", "_sketch"]).select("_i", "_sketch", "_node", "_docs")
    return _saved(shared.distinct(), "shared")


def central_pairs(shared: DataFrame) -> DataFrame:
    """``_a, _b``: every text with two others of each of its buckets.

    One is the text that shares its sketches with the most documents, which in a
    group of altered copies is the original. The other one differs by sketch.
    """
    ranked = shared.join(shared.groupBy("_node").agg(F.sum("_docs").alias("_rank")), "_node")
    centres = ranked.groupBy("_i", "_sketch").agg(
        F.max(F.struct("_rank", "_node")).alias("_centre"),
        F.min(F.struct(F.xxhash64("_node", F.col("_i") % 4), "_node")).alias("_other"),
    )
    others = F.explode(F.array("_centre._node", "_other._node"))
    return shared.join(centres, ["_i", "_sketch"]).select(F.col("_node").alias("_a"), others.alias("_b")).where("_a <> _b")


def _kmer_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, block in blocks(batches, "_text"):
        kmers, doc = labelled_kmers(block)
        ends = np.searchsorted(doc, np.arange(block.n_docs + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(kmers.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(name) for name in ("_number", "_part", "_size")), lists],
            names=["_number", "_part", "_size", "_kmers"],
        )


def unsettled_texts(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``_node, _number, _part, _size``: the texts of buckets that lie in several classes so far.

    ``_part`` numbers the class and ``_size`` counts its texts here. Buckets of
    two texts have had their pair compared.
    """
    rooted = shared.join(roots, "_node", "left").withColumn("_root", F.coalesce("_root", "_node"))
    split = rooted.groupBy("_i", "_sketch").agg(
        F.min("_root").alias("_low"), F.max("_root").alias("_high"), F.count(F.lit(1)).alias("_texts")
    )
    split = split.where("_low <> _high and _texts > 2")
    texts = rooted.join(split, ["_i", "_sketch"], "left_semi").select("_node", "_root").distinct()
    texts = _saved(texts.withColumn("_number", F.monotonically_increasing_id()), "unsettled")
    parts = texts.groupBy("_root").agg(F.min("_number").alias("_part"), F.count(F.lit(1)).alias("_size"))
    return texts.join(parts, "_root").select("_node", "_number", "_part", "_size")


def rare_kmer_pairs(texts: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``_a, _b``: numbers of all texts of different parts whose labelled k-mers can reach the similarity.

    ``texts`` has ``_number, _part, _size, _text``. Every text's k-mers are put in
    one common order: those of a single part first, then from rare to frequent.
    Two similar texts hold so many k-mers in common that the first of these comes
    early in both, and earlier still in the shorter text. What a thousand texts
    share comes late, unless it alone makes them similar.

    A pair is wanted once, at its first common k-mer. Every k-mer carries the
    ``LOOK_BACK`` ones before it, and a pair that agrees in one of those has been
    found already. Pairs whose common k-mers lie further apart come again and are
    made distinct at the end.
    """
    lists = texts.mapInArrow(_kmer_lists, "_number long, _part long, _size long, _kmers array<bigint>")
    kmers = lists.select("_number", "_part", "_size", F.size("_kmers").alias("_n"), F.explode("_kmers").alias("_kmer"))
    common = kmers.groupBy("_kmer").agg(
        F.min("_part").alias("_low"),
        F.max("_part").alias("_high"),
        F.count(F.lit(1)).alias("_texts"),
        F.max(F.struct("_size", "_part"))["_part"].alias("_largest"),
    )
    common = common.where("_low < _high").select("_kmer", "_texts", "_largest")
    ordered = kmers.join(common, "_kmer").groupBy("_number", "_part", "_n").agg(
        F.sort_array(F.collect_list(F.struct("_texts", "_kmer", "_largest"))).alias("_common")
    )
    # The first common k-mer of two similar texts has at least this share of the text from it on.
    spare = 1e-9
    reach = F.col("_n") - F.col("_at")
    missing = F.size("_common") - threshold * F.col("_n") + spare
    first = F.slice("_common", F.lit(1), F.floor(missing).cast("int") + 1)

    def placed(kmer: Column, place: Column) -> Column:
        before = F.slice("_first", F.greatest(place - LOOK_BACK, F.lit(0)) + 1, F.least(place, F.lit(LOOK_BACK)))
        return F.struct(
            kmer["_kmer"].alias("_kmer"),
            (F.col("_n") - F.col("_shared") + place).alias("_at"),
            (F.col("_part") != kmer["_largest"]).alias("_minor"),
            before["_kmer"].alias("_before"),
        )

    early = ordered.where(missing >= 0).select("_number", "_part", "_n", F.size("_common").alias("_shared"), first.alias("_first"))
    early = early.select("_number", "_part", "_n", F.inline(F.transform("_first", placed)))
    early = _saved(early, "early")

    share = threshold / (1 + threshold)
    short = early.where(reach >= 2 * share * F.col("_n") - spare)
    fits = (
        (F.col("s._part") != F.col("l._part"))
        & (F.struct("s._n", "s._number") < F.struct("l._n", "l._number"))
        & (F.least(F.col("s._n") - F.col("s._at"), F.col("l._n") - F.col("l._at")) >= share * (F.col("s._n") + F.col("l._n")) - spare)
        & ~F.arrays_overlap("s._before", "l._before")
    )

    def joined(short: DataFrame, long: DataFrame, a: str, b: str) -> DataFrame:
        pairs = short.alias("s").join(long.alias("l"), (F.col("s._kmer") == F.col("l._kmer")) & fits)
        return pairs.select(F.col(f"{a}._number").alias("_a"), F.col(f"{b}._number").alias("_b"))

    # Of two parts one is not the k-mer's largest, so the texts of a large class never meet each other.
    pairs = joined(short.where("_minor"), early, "s", "l").union(
        joined(short.where("not _minor"), early.where("_minor"), "l", "s")
    )
    return pairs.distinct()


def compared(pairs: DataFrame, contents: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``_a, _b`` that reach the similarity."""
    texts = pairs.join(contents.toDF("_a", "_text_a"), "_a").join(contents.toDF("_b", "_text_b"), "_b")
    return _saved(texts.mapInArrow(_linked_pairs(threshold), "_a binary, _b binary"), "links")


def all_roots(shared: DataFrame, contents: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """``_node, _root`` as from ``connected``, after all pairs that ``links`` leaves open are settled too.

    Each text's open pairs are compared in growing rounds. A round leaves out
    pairs that earlier ones have brought into one class.
    """
    roots = connected(links)
    unsettled = _saved(unsettled_texts(shared, roots), "unsettled")
    if unsettled.isEmpty():
        return roots
    pairs = rare_kmer_pairs(unsettled.join(contents, "_node"), threshold)
    order = Window.partitionBy("_a").orderBy(F.xxhash64("_b"), "_b")
    pairs = _saved(pairs.withColumn("_rank", F.row_number().over(order)), "pairs")
    last = pairs.agg(F.max("_rank")).first()[0] or 0
    first = 1
    while first <= last:
        rooted = unsettled.join(roots, "_node", "left").select("_number", "_node", F.coalesce("_root", "_node").alias("_root"))
        left = pairs.where(F.col("_rank").between(first, first * ROUND_GROWTH - 1))
        left = left.join(rooted.toDF("_a", "_node_a", "_root_a"), "_a").join(rooted.toDF("_b", "_node_b", "_root_b"), "_b")
        left = left.where("_root_a <> _root_b").select(F.col("_node_a").alias("_a"), F.col("_node_b").alias("_b"))
        found = compared(left, contents, threshold)
        if not found.isEmpty():
            links = links.union(found)
            roots = connected(links)
        first *= ROUND_GROWTH
    return roots


@keeps_columns
def mark_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """``docs`` with ``class_id`` (the smallest identifier of the class), ``class_size`` and ``kept``."""
    content = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = with_locator(docs).withColumns(
        {"_row": F.struct(F.col(id_col).alias("id"), "_locator"), "_text": content, "_node": F.unhex(F.sha2(content, 256))}
    )
    texts = _saved(rows.groupBy("_node").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_count")), "texts")

    sketched = rows.select("_node", "_text").mapInArrow(_sketch_rows, "_node binary, _sketches array<bigint>")
    sketched = _saved(sketched.select("_node", F.posexplode("_sketches").alias("_i", "_sketch")), "sketches")
    shared = shared_buckets(sketched)
    pairs = central_pairs(shared)
    pairs = _saved(pairs.select(F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b")).distinct(), "pairs")

    wanted = pairs.select(F.explode(F.array("_a", "_b")).alias("_node")).distinct().join(texts, "_node")
    contents = rows.join(wanted.select(F.col("_node"), "_first"), "_node").where("_row = _first").select("_node", "_text")
    contents = _saved(contents, "contents")
    roots = all_roots(shared, contents, compared(pairs, contents, threshold), threshold)

    root = F.coalesce("_root", "_node")
    rooted = _saved(texts.join(roots, "_node", "left").select("_node", root.alias("_root"), "_first", "_count"), "roots")
    classes = rooted.groupBy("_root").agg(F.min("_first").alias("_stays"), F.sum("_count").alias("_size"))
    named = rooted.join(classes, "_root").select("_node", "_stays", "_size")
    return rows.join(named, "_node").select(
        *[F.col(c) for c in docs.columns if c not in ADDED],
        F.col("_stays.id").alias("class_id"),
        F.col("_size").alias("class_size"),
        (F.col("_row") == F.col("_stays")).alias("kept"),
    )


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the class of near-duplicates it belongs to and whether it is the one that stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mark_near_copies(docs).select("doc_id", "class_id", "class_size", "kept")
