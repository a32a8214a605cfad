"""From a raw document table to token ids, in five stages.

Documents of poor quality go, then exact copies, then near copies; the rest is
mixed to the sources' target weights and encoded. Every stage reads what the
stage before kept, as Parquet, and returns the columns it was given; the last
one returns token ids. A null text counts as empty in every stage, whole rows
may repeat, an empty table passes through, and columns that share a name with a
stage's own measures keep their values.

    from corpus_pipeline import run
    run(spark, "<folder with documents.parquet and labels.parquet>").write.parquet("<folder>")
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm import byte_pairs, exact_copies, line_quality, mixture, near_copies
from sparkfit.session import new_run_dir
from sparkfit.sources.tables import table_path


def _apply(docs: DataFrame, added: tuple[str, ...], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The operator's rows with the columns of ``docs``, even where they are named like the ones it adds."""
    aside = {name: f"{name} (given)" for name in docs.columns if name in added}
    done = operator(docs.withColumnsRenamed(aside))
    return done.select([F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line model, trained on the given labels, takes for poor."""
    tables = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    field = line_quality.fit_quality(*tables)
    return _apply(docs, ("score",), lambda d: line_quality.score_quality(d, field).where(F.col("score") >= line_quality.GOOD_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _apply(docs, exact_copies.ADDED, lambda d: exact_copies.mark_copies(d).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return _apply(docs, near_copies.ADDED, lambda d: near_copies.mark_near_copies(d).where("kept"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that each source comes near its target share of the words."""
    def taken(d: DataFrame) -> DataFrame:
        mixed = mixture.mix_sources(d).where("repeats > 0")
        return mixed.withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))

    return _apply(docs, mixture.ADDED, taken)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    ranks = byte_pairs.read_ranks()
    decoded = byte_pairs.encode_texts(docs.select("doc_id", "source", "text"), ranks, decoded_col="decoded")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select(
        "doc_id",
        "source",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == text).alias("decodes"),
        "ids",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_to_targets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
