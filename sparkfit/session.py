"""Where jobs keep their outputs and intermediate tables.

Jobs never pick a machine-local folder on a cluster: they write under the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the folder set
with ``SparkContext.setCheckpointDir``). Only a local-mode session, which runs
on one machine, gets a fresh temporary folder when neither is set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate tables and job outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkfit-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that write tables need a shared folder "
        "that every executor can reach"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared folder, its lineage cut.

    Later plans read the saved rows instead of recomputing them, and a lost
    executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder + "/checkpoints")
    return df.checkpoint()


@contextmanager
def settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Hold session settings for the length of a block, then put back what was there."""
    earlier = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in earlier.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
