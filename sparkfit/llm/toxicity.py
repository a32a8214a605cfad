"""Toxicity of whole texts: boosted trees over a few dense measures, calibrated by isotonic regression.

The measures are how dense words of a lexicon are, how often one of them stands
near a word for "you", how many are spelled with digits or symbols for letters,
and the shares of capitals and exclamation marks. The lexicon itself is learned:
words found mostly in documents labelled toxic. Lexicon, trees and calibration
each learn from their own part of at most ``TRAIN_DOCS`` labelled documents,
drawn by hash, so none of them judges what another has memorised.

Rules: a null or empty text scores like a text without any of these signs. Rows
with a null label or identifier are not learned from. If a part of the sample
lacks one of the two labels, every score is the share of toxic labels (0 without
any). Every row gets a score, repeated ones too; an empty table gives an empty
result. A column named ``score`` is replaced.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.llm.blocks import TextBlock, blocks
from sparkfit.llm.line_quality import labelled_sample
from sparkfit.sources.tables import table_path

TRAIN_DOCS = 12_000
TOXIC_FROM = 0.5
LEAST_ODDS = 8
LEAST_EVIDENCE = 20
STEMS = (5, 6, 7, 8)
NEAR = 5

EDGES = " .,;:!?\"'()[]{}<>#*$%&|~_-"
YOU = ["you", "your", "you're", "u", "ur", "du", "dich", "dein", "deine", "tu", "toi", "vous", "ton", "ta", "te", "tú", "usted"]
# Signs commonly written for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


def plain(words: pa.Array) -> pa.Array:
    """Words in lower case without signs around them."""
    return pc.utf8_trim(pc.utf8_lower(words), characters=EDGES)


def undisguised(words: pa.Array) -> pa.Array:
    """Words with look-alike signs read as letters and signs between letters left out."""
    words = pc.utf8_lower(words)
    for sign, letter in DISGUISES.items():
        words = pc.replace_substring(words, sign, letter)
    return pc.replace_substring_regex(words, r"[^\pL]", "")


def learn_lexicon(texts: list[str], toxic: list[int]) -> list[str]:
    """Words and beginnings of words that speak for a toxic label, clearest first.

    They are ``LEAST_ODDS`` times as common in toxic documents, and the evidence
    for that (twice the log-likelihood ratio) leaves little room for chance.
    """
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        words = set(plain(pa.array(text.split(), pa.string())).to_pylist())
        seen[label].update(words.union(*[{w[:k] for w in words if len(w) > k} for k in STEMS]))
    share = sum(toxic) / len(toxic)
    found = {}
    for term, with_label in seen[1].items():
        without = seen[0][term]
        lift = with_label / (with_label + without) / share
        evidence = 2 * with_label * math.log(lift)
        if without:
            evidence += 2 * without * math.log(without / (with_label + without) / (1 - share))
        odds = (with_label + 0.5) / (without + 0.5) * (1 - share) / share
        if term and odds >= LEAST_ODDS and evidence >= LEAST_EVIDENCE:
            found[term] = evidence
    return sorted(found, key=lambda term: (-found[term], term))


def listed_words(words: pa.Array, lexicon: pa.Array) -> np.ndarray:
    """Which words are in the lexicon or begin with a part of it."""
    found = pc.is_in(words, value_set=lexicon)
    for k in STEMS:
        found = pc.or_(found, pc.is_in(pc.utf8_slice_codeunits(words, 0, k), value_set=lexicon))
    return found.to_numpy(zero_copy_only=False)


def toxicity_measures(block: TextBlock, lexicon: list[str]) -> np.ndarray:
    """Per text: lexicon density and count, density near "you", disguised words, capitals, "!", digits, length."""
    ids, distinct = block.distinct_words()
    distinct = distinct.cast(pa.large_string())
    listed = pa.array(lexicon, pa.large_string())
    bare = plain(distinct)
    hit = listed_words(bare, listed)
    altered = np.flatnonzero(pc.match_substring_regex(bare, r"[^\pL]").to_numpy(zero_copy_only=False) & ~hit)
    disguised = np.zeros(len(distinct), dtype=bool)
    disguised[altered] = listed_words(undisguised(distinct.take(pa.array(altered))), listed)
    you = pc.is_in(bare, value_set=pa.array(YOU, pa.large_string())).to_numpy(zero_copy_only=False)

    n, words = block.n_docs, np.maximum(block.n_words, 1)
    hits = np.flatnonzero((hit | disguised)[ids])
    near = np.append(np.flatnonzero(you[ids]), len(ids) + NEAR + 1)
    after = np.searchsorted(near, hits)
    close = np.zeros(len(hits), dtype=bool)
    for neighbour in (near[after], near[np.maximum(after - 1, 0)]):
        inside = np.minimum(neighbour, len(ids) - 1)
        close |= (np.abs(neighbour - hits) <= NEAR) & (block.doc[inside] == block.doc[hits])

    def per_doc(positions: np.ndarray) -> np.ndarray:
        return np.bincount(block.doc[positions], minlength=n)

    data, size = block.data, np.maximum(np.diff(block.offsets), 1)
    return np.column_stack(
        [
            per_doc(hits) / words,
            np.log1p(per_doc(hits)),
            per_doc(hits[close]) / words,
            per_doc(np.flatnonzero(disguised[ids])) / words,
            block.sums((data >= 65) & (data <= 90)) / size,
            block.sums(data == 33) / size,
            block.sums((data >= 48) & (data <= 57)) / size,
            np.log1p(block.n_words),
        ]
    )


def _texts_measured(texts: list[str], lexicon: list[str]) -> np.ndarray:
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    return np.concatenate([toxicity_measures(block, lexicon) for _, block in blocks([batch], "text")])


@dataclass
class ToxicityModel:
    """The lexicon, and the fitted trees with their calibration; without them a constant score."""

    lexicon: list[str]
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def apply(self, measured: DataFrame) -> DataFrame:
        """Turn the array column ``_measures`` into ``score``."""
        chance = vector_to_array("_chances")[1].alias("_chance")
        rows = self.trees.transform(measured.withColumn("_measures", array_to_vector("_measures")))
        rows = rows.select(*[name for name in measured.columns if name != "_measures"], chance)
        return self.curve.transform(rows).drop("_chance") if self.curve else rows


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column) -> ToxicityModel:
    """Learn from ``labels.toxic`` of the documents for which ``allowed`` holds."""
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, "toxic", allowed, TRAIN_DOCS).collect()
    sample = sorted((row["text"] or "", row["label"]) for row in sample)
    parts = [sample[i::3] for i in range(3)]
    if any(len({label for _, label in part}) < 2 for part in parts):
        return ToxicityModel([], constant=float(np.mean([label for _, label in sample])) if sample else 0.0)
    model = ToxicityModel(learn_lexicon([text for text, _ in parts[0]], [label for _, label in parts[0]]))

    def measured(part: list[tuple[str, int]]) -> DataFrame:
        rows = _texts_measured([text for text, _ in part], model.lexicon).tolist()
        pairs = [(row, float(label)) for row, (_, label) in zip(rows, part)]
        return spark.createDataFrame(pairs, "_measures array<double>, label double").coalesce(1)

    trees = GBTClassifier(featuresCol="_measures", predictionCol="_side", maxIter=20, maxDepth=3, seed=7)
    trees.setRawPredictionCol("_raw").setProbabilityCol("_chances")
    model.trees = trees.fit(measured(parts[1]).withColumn("_measures", array_to_vector("_measures")))
    curve = IsotonicRegression(featuresCol="_chance", labelCol="label", predictionCol="score")
    model.curve = curve.fit(model.apply(measured(parts[2])))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a document is toxic."""
    given = docs.drop("score")
    if model.trees is None:
        return given.withColumn("score", F.lit(model.constant))
    schema = T.StructType([*given.schema.fields, T.StructField("_measures", T.ArrayType(T.DoubleType()))])
    lexicon = model.lexicon

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, text_col):
            measures = pa.array(toxicity_measures(block, lexicon).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, measures], names=[*rows.schema.names, "_measures"])

    return model.apply(given.mapInArrow(run, schema))


def learns_from() -> Column:
    """Four fifths of the documents, by checksum of the identifier; the rest is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability of being toxic and the decision from ``TOXIC_FROM`` on."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")), learns_from())
    return score_toxicity(docs, model).select(
        "doc_id",
        (~learns_from()).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
