"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad, from the line's own measures and those
of the lines around it. Only whole documents are labelled, so in training every
line carries its document's label. A document's quality is the mean probability
of "good" over its lines (forward-backward marginals), weighted by line length,
and mapped to a probability by a logistic curve fitted to the training documents.

Training uses at most ``TRAIN_DOCS`` labelled documents, drawn by hash, in whole.
Chains are cut into runs of ``RUN_LINES`` lines; a text of more than ``TEXT_RUNS``
runs is learned from that many, spread evenly from its start to its end, and counts
no more than a text of one run. The logistic curve is fitted on every line.

Rules: a null or empty text is one empty line and gets the score of that line.
Rows with a null label or identifier are not learned from. If only one label or
none is there to learn from, every score is the mean label (0.5 without any).
Every row gets a score, repeated ones too; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.llm.blocks import NEWLINE, TextBlock, blocks, number_strings
from sparkfit.sources.tables import table_path

TRAIN_DOCS = 4_000
RUN_LINES = 24
TEXT_RUNS = 50
GOOD_FROM = 0.7

SYMBOLS, UPPER, LOWER, DIGITS, STOPS, SHOUTS, SPACE = range(7)
CLASSES = np.full(256, 7, dtype=np.uint8)
CLASSES[np.frombuffer(rb"#*$%&|<>{}[]\^~=_@/+", dtype=np.uint8)] = SYMBOLS
CLASSES[np.arange(ord("A"), ord("Z") + 1)] = UPPER
CLASSES[np.arange(ord("a"), ord("z") + 1)] = LOWER
CLASSES[np.arange(ord("0"), ord("9") + 1)] = DIGITS
CLASSES[np.frombuffer(b".,;:'\"()-", dtype=np.uint8)] = STOPS
CLASSES[np.frombuffer(b"!?", dtype=np.uint8)] = SHOUTS
CLASSES[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = SPACE


def line_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and the text it belongs to."""
    data, lengths, doc = block.lines()
    n = len(lengths)
    line = np.repeat(np.arange(n), lengths)
    counts = np.bincount(line * 8 + CLASSES[data], minlength=8 * n).reshape(n, 8)
    size = lengths + 1.0
    ids, _ = number_strings(data, lengths)
    _, first = np.unique(doc * (ids.max(initial=0) + 1) + ids, return_index=True)
    repeated = lengths > 0
    repeated[first] = False
    words, _ = block.distinct_words()
    again = np.flatnonzero((words[1:] == words[:-1]) & (block.doc[1:] == block.doc[:-1])) + 1
    word_line = np.cumsum(block.data == NEWLINE)[block.starts] + block.doc
    echoes = np.bincount(word_line[again], minlength=n) / (1.0 + np.bincount(word_line, minlength=n))
    own = np.column_stack(
        [
            counts[:, SYMBOLS] / size,
            counts[:, UPPER] / (counts[:, UPPER] + counts[:, LOWER] + 1.0),
            counts[:, DIGITS] / size,
            counts[:, STOPS] / size,
            counts[:, SHOUTS] / size,
            counts[:, 7] / size,
            (counts[:, SPACE] + 1) / size,
            np.log(size) / 10,
            repeated,
            echoes,
        ]
    )
    # The same measures of the lines before and after, where the text has them.
    joined = (doc[1:] == doc[:-1])[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * joined
    after[:-1] = own[1:] * joined
    return np.column_stack([np.ones(n), own, before, after]), size, doc


@dataclass
class LineField:
    """Weights of the "good" label against "bad", log weights of label changes, and the final curve."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good(self, features: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
        """Per line, the forward-backward probability of "good"; all texts advance together."""
        count = np.bincount(doc, minlength=n_docs)
        first = np.cumsum(count) - count
        local = np.column_stack([np.zeros(len(doc)), np.clip(features @ self.weights, -30, 30)])
        local = np.exp(local - local.max(axis=1, keepdims=True))
        moves = np.exp(self.moves)
        forward, backward = local.copy(), np.ones_like(local)
        order = np.argsort(-count, kind="stable")
        longest_first = -count[order]
        for step in range(int(count.max(initial=0))):
            live = order[: np.searchsorted(longest_first, -step)]
            at = first[live] + step
            if step:
                forward[at] *= forward[at - 1] @ moves
                back = first[live] + count[live] - 1 - step
                backward[back] = (backward[back + 1] * local[back + 1]) @ moves.T
                backward[back] /= backward[back].sum(axis=1, keepdims=True)
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)

    def raw(self, features: np.ndarray, size: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
        good = np.bincount(doc, self.good(features, doc, n_docs) * size, n_docs) / np.bincount(doc, size, n_docs)
        good = np.clip(good, 1e-6, 1 - 1e-6)
        return np.log(good / (1 - good))

    def score(self, features: np.ndarray, size: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.raw(features, size, doc, n_docs) + self.shift)))


def _adam(value: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        slope = gradient(value)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return value


def line_runs(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines to learn from, the run that each belongs to, and the text of every run.

    ``doc`` is the text of every line, in order.
    """
    first = np.searchsorted(doc, doc)
    nth = (np.arange(len(doc)) - first) // RUN_LINES
    last = (np.searchsorted(doc, doc, side="right") - 1 - first) // RUN_LINES
    # With more runs than are wanted, those at which the evenly growing share reaches the next whole number.
    wanted = np.minimum(last, TEXT_RUNS - 1)
    share = nth * wanted // np.maximum(last, 1)
    chosen = np.flatnonzero((nth == 0) | (share > (nth - 1) * wanted // np.maximum(last, 1)))
    heads = np.append(True, (doc[chosen][1:] != doc[chosen][:-1]) | (nth[chosen][1:] != nth[chosen][:-1]))[: len(chosen)]
    return chosen, np.cumsum(heads) - 1, doc[chosen][heads]


def fit_field(texts: list[str | None], labels: list[int], steps: int = 150) -> LineField:
    """Maximise the likelihood of the texts' labels on their lines."""
    labels = np.asarray(labels, dtype=float)
    rate = labels.mean() if len(labels) else 0.5
    if not len(labels) or not 0 < rate < 1:
        field = LineField(np.zeros(1 + 3 * 10), np.zeros((2, 2)), slope=0.0)
        field.shift = float(np.log(np.clip(rate, 1e-6, 1 - 1e-6) / np.clip(1 - rate, 1e-6, 1)))
        return field
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    parts, n_docs, n_runs = [], 0, 0
    for _, block in blocks([batch], "text"):
        features, _, doc = line_features(block)
        chosen, run, text = line_runs(doc)
        parts.append((features[chosen], run + n_runs, text + n_docs))
        n_docs, n_runs = n_docs + block.n_docs, n_runs + len(text)
    features, run, text = (np.concatenate(x) for x in zip(*parts))
    nth = np.arange(len(run)) - np.searchsorted(run, run)
    wide = np.zeros((n_runs, int(nth.max()) + 1, features.shape[1]))
    wide[run, nth] = features
    real = np.zeros(wide.shape[:2])
    real[run, nth] = 1
    weight = 1 / np.bincount(text)[text]
    counted, moved = real * weight[:, None], (real.sum(1) - 1) * weight
    n_features, run_labels = wide.shape[2], labels[text]
    good = run_labels[:, None]

    def gradient(value: np.ndarray) -> np.ndarray:
        """Expected minus observed counts of features and label changes, with a little shrinkage."""
        weights, moves = value[:n_features], np.exp(value[n_features:].reshape(2, 2))
        logits = np.clip(wide @ weights, -30, 30)
        local = np.stack([1 / (1 + np.exp(logits)), 1 / (1 + np.exp(-logits))], axis=2)
        forward, backward = local.copy(), np.ones_like(local)
        for t in range(1, local.shape[1]):
            forward[:, t] *= forward[:, t - 1] @ moves
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(local.shape[1] - 2, -1, -1):
            back = (backward[:, t + 1] * local[:, t + 1]) @ moves.T
            back /= back.sum(axis=1, keepdims=True)
            backward[:, t] = np.where(real[:, t + 1, None] > 0, back, 1.0)
        both = forward * backward
        expected = both[:, :, 1] / both.sum(axis=2)
        pairs = np.einsum("dti,ij,dtj->dtij", forward[:, :-1], moves, backward[:, 1:] * local[:, 1:])
        pairs *= (counted[:, 1:] / pairs.sum(axis=(2, 3)))[:, :, None, None]
        stays = np.array([((1 - run_labels) * moved).sum(), (run_labels * moved).sum()])
        by_line = np.einsum("dt,dtf->f", (expected - good) * counted, wide)
        by_move = pairs.sum(axis=(0, 1)) - np.diag(stays)
        return np.concatenate([by_line, by_move.ravel()]) / counted.sum() + 1e-5 * value

    value = _adam(np.zeros(n_features + 4), gradient, steps, 0.1)
    field = LineField(value[:n_features], value[n_features:].reshape(2, 2))
    raw = np.concatenate([field.raw(*line_features(block), block.n_docs) for _, block in blocks([batch], "text")])

    def curve(ab: np.ndarray) -> np.ndarray:
        missed = 1 / (1 + np.exp(-(ab[0] * raw + ab[1]))) - labels
        return np.array([(missed * raw).mean(), missed.mean()]) + 1e-3 * ab

    field.slope, field.shift = _adam(np.array([1.0, 0.0]), curve, 300, 0.05).tolist()
    return field


def learns_from(id_col: Column | str = "doc_id") -> Column:
    """Three quarters of the documents, by checksum of the identifier; the rest is held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 != 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled rows to learn from: the whole ``text``, and ``label``.

    The rows are drawn from the narrow label table, so that the texts need no
    shuffle: a table of ``limit`` keys is small at any size of the corpus.
    """
    drawn = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & allowed)
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def score_quality(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a document is good."""
    kept = docs.drop("score")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, text_col):
            scores = pa.array(field.score(*line_features(block), block.n_docs), pa.float64())
            yield pa.RecordBatch.from_arrays([*rows.columns, scores], names=[*rows.schema.names, "score"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def fit_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """The field learned from ``labels.quality`` of the documents that are not held out."""
    sample = labelled_sample(docs, labels, "quality", learns_from(), TRAIN_DOCS).collect()
    pairs = sorted((row["text"] or "", row["label"]) for row in sample)
    return fit_field([text for text, _ in pairs], [label for _, label in pairs])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability of good quality and the decision from ``GOOD_FROM`` on."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    field = fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_quality(docs, field).select(
        "doc_id",
        (~learns_from()).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
