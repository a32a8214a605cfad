"""A Parquet table replaced version by version, with a log of what each version merged.

Jobs that merge batches into a lasting table (upserts, incremental refits,
streaming sinks) cannot overwrite the folder they read from, and a half-written
folder must never be taken for the table. Each commit therefore writes the new
contents to a fresh folder ``<root>/data/v=<n>`` and only then appends one row
``(version, batch, note, committed_at)`` to ``<root>/log``. Readers take the
highest version in the log, so a job stopped before its log row is written
leaves the previous version in force, and rerunning the batch rewrites the
unfinished folder. Versions are never deleted by the library.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class VersionedTable:
    """A table at ``root`` whose current contents are its highest logged version.

    The log is read once when the object is made and kept up to date by
    ``commit``: one job writes a table at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        # Appending no rows makes the log folder exist, so reading it never probes a missing path.
        spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        entries = self._read_log().orderBy("version").collect()
        self._version = int(entries[-1]["version"]) if entries else None
        self._batches = {e["batch"] for e in entries}
        self._note = entries[-1]["note"] if entries else None

    @property
    def log_path(self) -> str:
        return self.root + "/log"

    def version_path(self, version: int) -> str:
        return f"{self.root}/data/v={version}"

    def _read_log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def log(self) -> DataFrame:
        """All commits so far (empty before the first)."""
        return self._read_log()

    def current_version(self) -> int | None:
        return self._version

    def batches(self) -> set[str]:
        """Batches already merged."""
        return set(self._batches)

    def last_note(self) -> str | None:
        """The note of the latest commit, such as a watermark."""
        return self._note

    def read(self) -> DataFrame | None:
        """The current contents, or None before the first commit."""
        if self._version is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(self._version))

    def read_or_empty(self) -> DataFrame:
        current = self.read()
        if current is not None:
            return current
        if self.schema is None:
            raise ValueError("an empty versioned table needs a schema")
        return self.spark.createDataFrame([], self.schema)

    def commit(self, contents: DataFrame, batch: str, note: str | None = None) -> int:
        """Write ``contents`` as the next version, then log it; returns the new version."""
        version = (self._version or 0) + 1
        contents.write.mode("overwrite").parquet(self.version_path(version))
        entry = [(version, batch, note, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._version, self._note = version, note
        self._batches.add(batch)
        return version
