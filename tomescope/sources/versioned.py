"""A table published as numbered versions, with a commit log.

Each version is a complete Parquet table in its own folder.  A version becomes
visible only when its commit record is appended to the log after the data
write has finished, so a job that dies mid-write leaves the previous version
current and the half-written folder unreferenced.  The log also records the
last applied input batch, which is what makes re-running a job resume at the
first unapplied batch instead of applying one twice.

Both the data and the log are written through Spark, so the same code works on
a local folder and on a cluster file system.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("contents", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Version:
    version: int
    batch_id: int | None
    path: str
    rows: int | None
    #: A checksum of the input batch, if its loader keeps one.
    contents: int | None = None


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._versions: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Committed versions, oldest first.  The log is read once per object and
        kept current by ``publish``; one job owns a table while it writes."""
        if self._versions is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
            except AnalysisException:
                rows = []
            self._versions = sorted(
                (Version(**r.asDict()) for r in rows), key=lambda v: v.version
            )
        return list(self._versions)

    def current(self) -> Version | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, version: Version | None = None) -> DataFrame:
        v = version or self.current()
        if v is None:
            raise LookupError(f"no published version under {self.root}")
        return self.spark.read.parquet(v.path)

    def publish(self, df: DataFrame, batch_id: int | dict[int, int] | None) -> Version:
        """Writes ``df`` as the next version, then commits it to the log.

        ``batch_id`` names the input batch that the version adds, or all of them with
        their checksums; they are recorded in one file, so either all or none count as
        applied."""
        prev = self.current()
        number = 1 if prev is None else prev.version + 1
        path = f"{self.root}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        batches = batch_id if isinstance(batch_id, dict) else {batch_id: None}
        records = [Version(number, b, path, None, contents) for b, contents in (batches or {None: None}).items()]
        log = self.spark.createDataFrame([r.__dict__ for r in records], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").json(self.log_path)
        self._versions = self.versions() + records
        return records[-1]

    def last_batch(self) -> int | None:
        applied = [v.batch_id for v in self.versions() if v.batch_id is not None]
        return max(applied) if applied else None


def batch_ids(df: DataFrame, column: str = "batch_id") -> list[int]:
    """The distinct batch ids of a feed, ascending (a small list: one per load batch)."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect() if r[0] is not None]


def lit_none(dtype: str):
    return F.lit(None).cast(dtype)
