"""Readers for the listing tables and writers for the tables the jobs publish."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tomescope.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scans one Parquet table with its declared schema (when it has one).

    Selecting ``columns`` here lets the scan read only those columns.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def input_version(spark: SparkSession, path: str) -> str:
    """Names a table's present contents within this application."""
    return f"{spark.sparkContext.applicationId}-{contents_version(spark, path)}"


def contents_version(spark: SparkSession, path: str) -> str:
    """Names a table's present contents, in any application: files, their lengths and times of change."""
    jvm, found = spark.sparkContext._jvm, [path]
    root = jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in system.listStatus(root):
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(found).encode()).hexdigest()


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write tables and reports into.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder under the system temp directory,
    which is then recorded as the session's checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    import tempfile

    root = tempfile.mkdtemp(prefix="tomescope-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job; runs never share or clean up each other's output."""
    run = f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    if run.startswith("/"):
        os.makedirs(run, exist_ok=True)
    return run


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Writes a Parquet table and returns a DataFrame that reads it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
