"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, as a written table, and
returns a table with the same columns.  The last one returns packed pieces.

Documents have ``doc_id`` and ``text``; all other columns are carried along unread,
whatever their names, but for ``n_chars``, which follows the text.  Null, empty and
blank texts have no words and go in the first stage; a later stage that meets them
keeps them.  Each stage turns an empty table into an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.llm.decontamination import find_benchmark_items
from tomescope.llm.line_dedup import remove_repeated_lines
from tomescope.llm.near_duplicates import near_duplicates
from tomescope.llm.packing import pack_examples
from tomescope.llm.quality_rules import quality_rules
from tomescope.sources.tables import new_run_dir, read_table, write_table


def _with_new_texts(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents and texts that ``change`` returns.  It cannot touch or clash with other columns."""
    own = ("doc_id", "text")
    others = F.struct(F.lit(True), *(c for c in docs.columns if c not in own)).alias("__others")
    changed = change(docs.select(*own, others))
    values = {c: F.col(c) if c in own else F.col("__others")[c] for c in docs.columns}
    if "n_chars" in values:
        values["n_chars"] = F.length("text").cast("long")
    return changed.select(*(value.alias(c) for c, value in values.items()))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops rejected documents, and from the others the lines that fail.

    Repeated rows are judged alike."""
    return _with_new_texts(docs, lambda texts: quality_rules(texts).filter("kept").withColumn("text", F.col("clean_text")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that repeat across documents.  Near copies of whole documents are left to the next stage.

    Of equal passages the one in the document with the smallest id stays; rows that
    share an id count as one document."""
    return _with_new_texts(docs, lambda texts: remove_repeated_lines(texts, near_copies=80))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id.

    All rows that have this id stay."""
    gone = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item, with all rows that share their ids."""
    leaks = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens.  Repeated rows are packed one by one."""
    return pack_examples(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
