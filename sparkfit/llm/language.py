"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its subwords: all runs of two, three
and four bytes in lower case, each hashed to one of ``BUCKETS`` rows. A linear
softmax on that average gives the language. Embeddings and softmax are trained
together by stochastic gradient descent on whole documents of known language,
drawn by hash: at most ``TRAIN_DOCS``, no more than ``PER_LANGUAGE`` of a language,
and equally many of each as far as there are.

Some of those documents are set aside to calibrate: the temperature that makes
the probabilities fit, and the least probability at which 99 % of the accepted
answers are right (or 0). An answer below it is marked as not ``accepted``.

Rules: a null text, or one without letters, gets ``und`` with score 0 and is not
accepted, and so does every text if no document of known language is there to
learn from. Every row gets an answer, repeated ones too; an empty table gives an
empty result. Columns named like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.llm.blocks import SPACES, TextBlock, blocks
from sparkfit.llm.line_quality import learns_from
from sparkfit.sources.tables import table_path

UNKNOWN = "und"
TRAIN_DOCS = 4_000
PER_LANGUAGE = 1_000
BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 4
SIZES = (2, 3, 4)

ADDED = {"lang_pred": T.StringType(), "score": T.DoubleType(), "accepted": T.BooleanType()}
LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A") : ord("Z") + 1] += 32
LOWER[SPACES] = 32


def subwords(block: TextBlock) -> Iterator[np.ndarray]:
    """For each size, the bucket of the subword that begins at every byte; a text goes on as spaces after its end."""
    text = np.concatenate([LOWER[block.data], np.full(max(SIZES), 32, dtype=np.uint32)])
    n = len(block.data)
    ends = block.offsets[1:][block.offsets[1:] > block.offsets[:-1]]
    code = text[:n].copy()
    for size in range(2, max(SIZES) + 1):
        following = text[size - 1 : size - 1 + n].copy()
        for back in range(1, size):
            # The last bytes of a text would otherwise be followed by the next text.
            last = ends - back
            following[last[last >= 0]] = 32
        code = code * np.uint32(0x01000193) + following
        if size in SIZES:
            yield ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages, the weight of every bucket for each of them, and the calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def logits(self, block: TextBlock) -> np.ndarray:
        """The softmax is linear, so averaging embeddings equals averaging the buckets' weights."""
        total = np.zeros((block.n_docs, len(self.languages)))
        filled = np.flatnonzero(block.offsets[1:] > block.offsets[:-1])
        heads = block.offsets[:-1][filled]
        for buckets in subwords(block) if len(filled) else ():
            for i in range(len(self.languages)):
                total[filled, i] += np.add.reduceat(self.weights[i][buckets], heads, dtype=np.float64)
        return total / (len(SIZES) * np.maximum(np.diff(block.offsets), 1))[:, None] + self.bias

    def probabilities(self, block: TextBlock) -> np.ndarray:
        return softmax(self.logits(block) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_languages(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    target = np.searchsorted(names, languages)
    documents: list[np.ndarray] = []
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    for _, block in blocks([batch], "text"):
        found = np.stack(list(subwords(block)), axis=1)
        documents += [found[a:b].ravel() for a, b in zip(block.offsets[:-1], block.offsets[1:])]

    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    outputs, bias = draw.normal(0, 0.1, (DIMENSIONS, len(names))), np.zeros(len(names))
    learned = [i for i in range(len(documents)) if i % 5 or len(documents) < 50]
    for epoch in range(EPOCHS):
        rate = 1.0 * (1 - epoch / EPOCHS)
        for i in draw.permutation(learned):
            buckets, counts = np.unique(documents[i], return_counts=True)
            if not len(buckets):
                continue
            share = counts / counts.sum()
            average = share @ embeddings[buckets]
            missed = softmax(average @ outputs + bias)
            missed[target[i]] -= 1
            slope = outputs @ missed
            outputs -= rate * np.outer(average, missed)
            bias -= 0.1 * rate * missed
            embeddings[buckets] -= rate * np.outer(share * len(share) ** 0.5, slope)
    model = LanguageModel(names, np.ascontiguousarray((embeddings @ outputs).T, dtype=np.float32), bias)

    aside = [i for i in range(len(documents)) if not i % 5]
    batch = pa.RecordBatch.from_arrays([pa.array([texts[i] for i in aside], pa.string())], names=["text"])
    logits = np.concatenate([model.logits(block) for _, block in blocks([batch], "text")])
    right = np.arange(len(aside)), target[aside]
    tries = np.geomspace(0.02, 5, 40)
    model.temperature = float(min(tries, key=lambda t: -np.log(softmax(logits / t)[right] + 1e-12).mean()))
    chances = softmax(logits / model.temperature)
    order = np.argsort(-chances.max(axis=1), kind="stable")
    correct = (chances.argmax(axis=1) == target[aside])[order]
    good = np.flatnonzero(np.cumsum(correct) >= 0.99 * np.arange(1, len(aside) + 1))
    if len(good) and good[-1] + 1 < len(aside):
        model.accept_from = float(chances.max(axis=1)[order][good[-1]])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score``, and whether the answer is ``accepted``."""
    given = docs.drop(*[name for name in ADDED if name != text_col])
    schema = T.StructType([*given.schema.fields, *[T.StructField(*column) for column in ADDED.items()]])
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, text_col):
            lettered = pc.match_substring_regex(rows.column(text_col), r"\pL")
            known = pc.fill_null(lettered, False).to_numpy(zero_copy_only=False) & (len(names) > 1)
            best, score = np.full(block.n_docs, len(names) - 1), np.zeros(block.n_docs)
            if known.any():
                chances = model.probabilities(block)
                best[known], score[known] = chances.argmax(axis=1)[known], chances.max(axis=1)[known]
            added = [pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (score >= model.accept_from))]
            yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, *ADDED])

    return given.mapInArrow(run, schema)


def training_documents(docs: DataFrame, limit: int = TRAIN_DOCS) -> DataFrame:
    """``text`` and ``lang`` of at most ``limit`` documents to learn from, with every language among them.

    They are drawn from identifiers and languages alone, a few per language and
    task before any shuffle; only the texts drawn are read.
    """
    allowed = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & learns_from())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = allowed.select("doc_id", "lang").withColumn("turn", F.row_number().over(by_hash)).where(
        F.col("turn") <= min(limit, PER_LANGUAGE)
    )
    drawn = ranked.orderBy("turn", "lang").limit(limit).select("doc_id")
    return allowed.join(F.broadcast(drawn), "doc_id", "left_semi").select("text", "lang")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its language as learned from documents that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    pairs = sorted((row["text"], row["lang"]) for row in training_documents(docs).collect())
    model = fit_languages([text for text, _ in pairs], [lang for _, lang in pairs])
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (~learns_from()).alias("held_out"), "lang_pred", "score", "accepted")
