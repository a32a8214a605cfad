"""Mixing sources to target weights with hash thresholds.

Every document gets a fixed place on a ring of hashes. A source's budget is met
by taking all documents below a threshold, so a smaller budget always takes a
subset of what a larger one takes, and no sort is needed: word counts are summed
by source and hash bucket, the bucket in which the budget runs out is found from
those sums, and only that bucket is split further until the threshold is exact.

Targets: sources are ordered by code point, null last, and given the repeating
weights. They share the words of the whole corpus by weight; a source's target
stops at ``max_repeats`` times its own words, and the excess is shared out again
by weight. A target beyond the source's words takes every document as often as
it fits and some once more.

Rules: a null text has no words; documents without words are taken as their hash
says and add nothing. A source without words gets target 0. Rows that agree in
identifier and text share a hash and are taken together. An empty table gives an
empty result. The hash depends on identifier and text alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.llm.columns import keeps_columns
from sparkfit.session import new_run_dir
from sparkfit.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
PLACE_BITS = 60
BUCKET_BITS = 12
ADDED = ("size", "source_size", "target", "repeats")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``_source, _source_size, _target`` from one row per source with ``_source_size``.

    Shares grow together until a source meets its ceiling, so with sources in the
    order of ceiling per weight, a prefix of them is at the ceiling and the rest
    split what is left by weight. This orders one row per source in one task.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    by_ceiling = Window.orderBy(F.col("_ceiling") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_ceiling", F.col("_source_size") * F.lit(float(max_repeats)))
        .withColumn("_left", F.sum("_source_size").over(every) - F.coalesce(F.sum("_ceiling").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
        .withColumn("_full", F.col("_ceiling") <= F.col("_level") * F.col("_weight"))
        .withColumn("_share", F.max(F.when(~F.col("_full"), F.col("_level"))).over(every) * F.col("_weight"))
        .select(
            "_source", "_source_size", F.when(F.col("_full"), F.col("_ceiling")).otherwise(F.col("_share")).alias("_target")
        )
    )


def saved_small(df: DataFrame, label: str) -> DataFrame:
    """``df`` (a row per source) as one file, whose size lets Spark decide whether a join may broadcast it."""
    folder = new_run_dir(df.sparkSession, label)
    df.coalesce(1).write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``_source, _below``: documents placed below ``_below`` add up to about ``_budget`` words.

    ``sized`` has ``_source, _place, _size`` and ``budgets`` has ``_source, _budget``.
    Each pass sums words by the next 12 bits of the place, finds the bucket in
    which the budget runs out, and keeps only that bucket's rows for the next pass.
    The last bucket is a single place, taken if that comes nearer to the budget.
    """
    spark = sized.sparkSession
    found = budgets
    for low in range(PLACE_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        sums = sized.groupBy("_source", F.shiftright("_place", low).alias("_bucket")).agg(F.sum("_size").alias("_words"))
        upto = Window.partitionBy("_source").orderBy("_bucket")
        budget = found.select(F.col("_source").alias("_of"), "_budget")
        runs_out = (
            sums.withColumn("_upto", F.sum("_words").over(upto))
            .join(budget, F.col("_source").eqNullSafe(F.col("_of")))
            .where("_upto > _budget")
            .groupBy("_source")
            .agg(F.min_by(F.struct("_bucket", "_upto", "_words", "_budget"), "_bucket").alias("_at"))
        )
        found = saved_small(
            runs_out.select(
                "_source",
                F.col("_at._bucket").alias("_bucket"),
                (F.col("_at._budget") - F.col("_at._upto") + F.col("_at._words")).alias("_budget"),
                F.col("_at._words").alias("_words"),
            ),
            "thresholds",
        )
        if low:
            opened = found.select(F.col("_source").alias("_of"), F.col("_bucket").alias("_open"))
            inside = sized.join(
                opened, F.col("_source").eqNullSafe(F.col("_of")) & (F.shiftright("_place", low) == F.col("_open"))
            )
            folder = new_run_dir(spark, "bucket")
            inside.select("_source", "_place", "_size").write.parquet(folder)
            sized = spark.read.parquet(folder)
    nearer = F.when(F.col("_budget") * 2 >= F.col("_words"), 1).otherwise(0)
    return found.select("_source", (F.col("_bucket") + nearer).alias("_below"))


@keeps_columns
def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``: how often the mix takes each row."""
    text: Column = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.withColumns(
        {
            "_source": F.col(source_col),
            "_size": F.regexp_count(text, F.lit(WORD)).cast("long"),
            "_place": F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 64 - PLACE_BITS),
        }
    )
    folder = new_run_dir(docs.sparkSession, "sizes")
    rows.select("_source", "_place", "_size").write.parquet(folder)
    sized = docs.sparkSession.read.parquet(folder)
    sizes = sized.groupBy("_source").agg(F.sum("_size").alias("_source_size"))
    targets = saved_small(source_targets(sizes, weights, max_repeats), "targets").withColumn(
        "_whole", F.when(F.col("_source_size") > 0, F.floor(F.col("_target") / F.col("_source_size"))).otherwise(0)
    )
    budgets = targets.select("_source", (F.col("_target") - F.col("_whole") * F.col("_source_size")).alias("_budget"))
    below = hash_thresholds(sized, budgets)
    plan = targets.join(
        below.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")), "left"
    ).select(F.col("_source").alias("_of"), "_source_size", "_target", "_whole", F.coalesce("_below", F.lit(0)).alias("_below"))
    plan = saved_small(plan, "plan")
    extra = F.when(F.col("_place") < F.col("_below"), 1).otherwise(0)
    return rows.join(plan, F.col("_source").eqNullSafe(F.col("_of"))).select(
        *[F.col(c) for c in docs.columns if c not in ADDED],
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        # Documents without words fit any number of times, but are not repeated more often than others.
        F.least(F.col("_whole") + extra, F.lit(max_repeats)).cast("int").alias("repeats"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, its source's words and target, and how many of its words the mix takes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
