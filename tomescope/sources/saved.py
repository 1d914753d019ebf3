"""Finding saved models again, also from another session.

Each data folder has a log per kind of model under the work folder.  A training run
appends one record when everything it saved is complete, so a reader sees either the
model before or the new one.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tomescope.sources.tables import contents_version, table_path, work_root

RECORD = "number long, inputs string, outputs string"


class ModelNotFound(LookupError):
    """No model of this kind has been saved for the data folder."""


def _log(spark: SparkSession, data_dir: str, kind: str) -> str:
    return f"{work_root(spark)}/saved_models/{kind}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _records(spark: SparkSession, data_dir: str, kind: str) -> list:
    try:
        rows = spark.read.schema(RECORD).json(_log(spark, data_dir, kind)).collect()  # one per training run
    except AnalysisException:
        return []
    return sorted(rows, key=lambda r: (r["number"], r["outputs"]))


def save_record(spark: SparkSession, data_dir: str, kind: str, outputs: dict[str, str]) -> None:
    """Makes ``outputs``, the paths of a completely saved model, the current one."""
    known = _records(spark, data_dir, kind)
    number = known[-1]["number"] + 1 if known else 1
    inputs = contents_version(spark, table_path(data_dir, "raw_listings"))
    record = spark.createDataFrame([(number, inputs, json.dumps(outputs))], RECORD)
    record.coalesce(1).write.mode("append").json(_log(spark, data_dir, kind))


def current_model(spark: SparkSession, data_dir: str, kind: str) -> dict[str, str]:
    """The paths of the newest saved model; raises ``ModelNotFound`` if there is none."""
    known = _records(spark, data_dir, kind)
    if not known:
        raise ModelNotFound(f"no {kind} has been saved for {data_dir}; train it first")
    return json.loads(known[-1]["outputs"])


def is_trained(spark: SparkSession, data_dir: str, kind: str) -> bool:
    """Whether the newest saved model was fitted on the raw listings as they are now."""
    known = _records(spark, data_dir, kind)
    return bool(known) and known[-1]["inputs"] == contents_version(spark, table_path(data_dir, "raw_listings"))
