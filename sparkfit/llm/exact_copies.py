"""Exact deduplication with lasting keyed state.

Documents pass through a streaming aggregation keyed by the digest of their
text. Its state lives in RocksDB, on disk, and never expires: per digest it
holds how many rows came, and the identifier and content locator of the row that
stays. A digest alone decides nothing: wherever one was hit more than once, the
full text of every row is compared with the text found through the locator, and
rows that differ form groups of their own.

Rules: a null text counts as empty, so null and empty texts are copies of each
other. The row with the largest identifier stays; a null identifier counts as
smallest, and among rows with equal identifiers the one with the largest locator
stays, so one row per group stays even if whole rows repeat. An empty table
gives an empty result. Other columns pass through, except those named like an
added column, which are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.columns import keeps_columns
from sparkfit.session import new_run_dir
from sparkfit.sources.tables import table_path

# State on disk, and closed as soon as a task has committed its part: an open store reserves space.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
ADDED = ("keep_id", "group_size", "kept", "digest")


def sha256_of(text: Column) -> Column:
    return F.sha2(text, 256)


def with_locator(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_locator``: the file a row lies in and its position there.

    Rows that do not come straight from Parquet files are first saved to the
    shared folder, so that every text can be found again later.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn("_locator", place)
    except AnalysisException:
        saved = new_run_dir(docs.sparkSession, "contents")
        docs.write.parquet(saved)
        return docs.sparkSession.read.schema(docs.schema).parquet(saved).withColumn("_locator", place)


def stream_into_state(fingerprints: DataFrame) -> DataFrame:
    """Pass ``_digest, _id, _locator`` through the keyed state; returns one row per digest."""
    spark = fingerprints.sparkSession
    folder = new_run_dir(spark, "fingerprints")
    fingerprints.write.parquet(f"{folder}/arrivals")
    earlier = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        spark.readStream.schema(fingerprints.schema).parquet(f"{folder}/arrivals").groupBy("_digest").agg(
            F.max(F.struct("_id", "_locator")).alias("_stays"), F.count(F.lit(1)).alias("_size")
        ).writeStream.format("noop").outputMode("update").option("checkpointLocation", f"{folder}/state").trigger(
            availableNow=True
        ).start().awaitTermination()
    finally:
        for name, value in earlier.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    state = spark.read.format("statestore").load(f"{folder}/state")
    return state.select("key.*", "value.*").toDF("_digest", "_stays", "_size")


@keeps_columns
def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest_of: Callable[[Column], Column] = sha256_of,
) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``digest``, one row per input row."""
    spark = docs.sparkSession
    content = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = with_locator(docs).withColumns({"_id": F.col(id_col), "_text": content, "_digest": digest_of(content)})
    state = stream_into_state(rows.select("_digest", "_id", "_locator"))

    # Full bytes are checked wherever a digest was hit again; only those texts are saved.
    saved = new_run_dir(spark, "hits")
    rows.select("_digest", "_id", "_locator", "_text").join(
        state.where("_size > 1").select("_digest", "_stays"), "_digest"
    ).write.parquet(saved)
    hits = spark.read.parquet(saved)
    originals = hits.where("_locator = _stays._locator").select("_digest", F.col("_text").alias("_original"))
    strays = hits.join(originals, "_digest").where("_text <> _original").select("_digest")

    same = rows["_digest"] == state["_digest"]
    if not strays.isEmpty():
        shared = strays.distinct()
        regrouped = (
            hits.join(shared, "_digest", "left_semi")
            .groupBy("_digest", "_text")
            .agg(F.max(F.struct("_id", "_locator")).alias("_stays"), F.count(F.lit(1)).alias("_size"))
            .select("_digest", "_stays", "_size", F.col("_text").alias("_only"))
        )
        state = state.join(shared, "_digest", "left_anti").withColumn("_only", F.lit(None).cast("string"))
        state = state.unionByName(regrouped)
        same = (rows["_digest"] == state["_digest"]) & (state["_only"].isNull() | (state["_only"] == rows["_text"]))
    return rows.join(state, same).select(
        *[F.col(c) for c in docs.columns if c not in ADDED],
        F.col("_stays._id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_locator") == F.col("_stays._locator")).alias("kept"),
        rows["_digest"].alias("digest"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the document of equal text that stays, and how many share that text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
