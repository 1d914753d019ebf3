"""Corpus jobs of ``(spark, data_dir)`` over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.llm import chat_format
from tomescope.llm.compression_quality import fit_compression_quality, score_quality
from tomescope.llm.decontamination import find_benchmark_items
from tomescope.llm.hard_negatives import hard_negatives
from tomescope.llm.line_dedup import remove_repeated_lines
from tomescope.llm.main_text import extract_main_text
from tomescope.llm.near_duplicates import near_duplicates
from tomescope.llm.packing import pack_examples
from tomescope.llm.quality_rules import quality_rules
from tomescope.llm.secret_scan import secret_report
from tomescope.llm.token_alignment import align_tokens
from tomescope.llm.token_store import write_token_store
from tomescope.llm.url_filter import judge_urls
from tomescope.sources.tables import new_run_dir, read_table

#: Verdicts on hosts and paths; the longest rule that fits decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens."""
    return pack_examples(read_table(spark, data_dir, "documents"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier document has."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reports what the result says when it is read back."""
    return chat_format.read_back(chat_format.format_conversations(conversations))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), URL_RULES)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_compression_quality(docs, labels.filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_rules(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers line up in every document."""
    found = align_tokens(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )


def store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to files and reports what the files hold."""
    folder = f"{new_run_dir(spark, 'token_store')}/documents"
    stored = write_token_store(read_table(spark, data_dir, "documents"), folder).read()
    return stored.select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def negatives_for_every_fiftieth(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the rows whose ids are divisible by 50."""
    return hard_negatives(vectors, lambda vec_id: vec_id % 50 == 0)
