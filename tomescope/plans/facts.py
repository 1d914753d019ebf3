"""The facts build: raw listings to the published listing fact table.

``build_facts`` publishes staging and analysis as temporary views, writes the
analysis rows, runs the accepted-values tests and then writes the fact table,
each build to a folder of its own.  Downstream jobs read the written table instead of the
lazy views, so the regular expressions of the rules run once per listing and a
filter on a derived column never re-evaluates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.functions import patterns as P
from tomescope.operators import analysis as A
from tomescope.operators import staging as S
from tomescope.sources.tables import input_version, new_run_dir, read_table, table_path, write_table

STAGING_VIEW = "stg_listings"
ANALYSIS_VIEW = "int_listing_risk_analysis"


class DataTestFailed(RuntimeError):
    """A data test returned offending rows."""


_published: dict[str, str] = {}


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def staging_of(spark: SparkSession, data_dir: str, rules: P.RiskRules = P.DEFAULT_RULES) -> DataFrame:
    return S.build_staging(raw_listings(spark, data_dir), rules)


def analysis_of(spark: SparkSession, data_dir: str, rules: P.RiskRules = P.DEFAULT_RULES) -> DataFrame:
    return A.build_analysis(staging_of(spark, data_dir, rules), rules)


def check_fact_values(facts: DataFrame) -> None:
    """Runs the accepted-values tests and raises on any offending value."""
    bad = A.fact_value_tests(facts).collect()
    if bad:
        raise DataTestFailed(f"accepted-values test failed: {[r.asDict() for r in bad]}")


def build_facts(
    spark: SparkSession, raw: DataFrame, out_path: str, rules: P.RiskRules = P.DEFAULT_RULES
) -> DataFrame:
    """Staging and analysis as views, the fact table written to ``out_path``
    (replacing it), then the value tests.  Returns the written table."""
    staged = S.build_staging(raw, rules)
    staged.createOrReplaceTempView(STAGING_VIEW)
    analysis = A.build_analysis(spark.table(STAGING_VIEW), rules)
    analysis.createOrReplaceTempView(ANALYSIS_VIEW)
    # The analysis rows are written once, so the rules run once per listing;
    # the fact table is then a column projection of that table.
    written = write_table(spark.table(ANALYSIS_VIEW), analysis_path(out_path))
    facts = A.listing_facts(written)
    check_fact_values(facts)
    return write_table(facts, out_path)


def analysis_path(facts_out: str) -> str:
    """Where a facts build keeps the full analysis rows it derived the facts from."""
    return f"{facts_out}_analysis"


def facts_path(spark: SparkSession) -> str:
    """A new folder for each build, so that readers of an earlier one are never disturbed."""
    return f"{new_run_dir(spark, 'listing_facts')}/facts"


def publish_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the facts; only a table that passes its value tests replaces the published one."""
    key = input_version(spark, table_path(data_dir, "raw_listings"))
    path = facts_path(spark)
    facts = build_facts(spark, raw_listings(spark, data_dir), path)
    _published[key] = path
    return facts


def published_path(spark: SparkSession, data_dir: str) -> str:
    key = input_version(spark, table_path(data_dir, "raw_listings"))
    if key not in _published:
        publish_facts(spark, data_dir)
    return _published[key]


def listing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of ``data_dir``'s raw listings.

    It is built on the first call of an application, and again when the files of
    the raw listings have changed.
    """
    return spark.read.parquet(published_path(spark, data_dir))


def listing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis rows (staging columns plus every derived column) behind the
    fact table of ``data_dir``, built with it once per application."""
    return spark.read.parquet(analysis_path(published_path(spark, data_dir)))


def eligible(facts: DataFrame) -> DataFrame:
    """Rows fit for price modelling: neither High Risk nor low volume confidence."""
    return facts.filter(
        ~F.col("risk_category").eqNullSafe(F.lit("High Risk")) & ~F.col("volume_confidence").eqNullSafe(F.lit("low"))
    )


# Registered queries -------------------------------------------------------


def build_listing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole facts build over ``raw_listings``: staging and analysis views, the
    fact table written and value-tested."""
    facts = publish_facts(spark, data_dir)
    return facts


def build_staging_query(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staging_of(spark, data_dir)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.normalize_listings(raw_listings(spark, data_dir))


def extract_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.drop_null_keys(raw_listings(spark, data_dir))
    return S.extract_aspects(rows).select("item_id", "aspect_book_title", "aspect_issue_number", "aspect_unit_of_sale")


def aspects_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.drop_null_keys(raw_listings(spark, data_dir))
    return S.aspects_to_map(rows).select("item_id", "aspects")


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.drop_null_keys(raw_listings(spark, data_dir))
    return S.title_stats(rows).select("item_id", "title_length", "title_word_count")


def flag_boxset(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.drop_null_keys(raw_listings(spark, data_dir)).withColumn("title", F.trim("title"))
    return S.flag_boxset(rows).select("item_id", "is_boxset")


def exclude_merchandise(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.drop_null_keys(raw_listings(spark, data_dir)).select("item_id", "title", "created_at")
    newest = S.latest_per_key(rows, "item_id", "created_at")
    return S.exclude_merchandise(newest).select("item_id", F.trim("title").alias("title"))


def resolve_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_of(spark, data_dir).select(
        "item_id", "volume_number", "volume_number_end", "volume_count", "volume_confidence"
    )


def listing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_of(spark, data_dir).select(
        "item_id", "aspect_suggests_lot", "boxset_side_story_edition_included",
        "standalone_side_story_edition", "is_special_edition", "title_desc_mismatch",
    )


def price_per_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_of(spark, data_dir).select("item_id", "price_per_volume")


def score_listing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_of(spark, data_dir).select(
        "item_id", "text_risk_score", "price_risk_score", "total_risk_score", "risk_category"
    )


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value tests of the fact table.  Offending rows are written down and fail the run."""
    bad = A.fact_value_tests(A.listing_facts(analysis_of(spark, data_dir)))
    path = f"{new_run_dir(spark, 'accepted_values_check')}/offending"
    written = write_table(bad, path)
    if not written.isEmpty():
        raise DataTestFailed(f"accepted-values test failed, see {path}")
    return written


def risk_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """By seller country: listings, high-risk listings, and the median per-volume
    price of the other listings."""
    facts = listing_facts(spark, data_dir)
    return risk_by_country_of(facts)


def risk_by_country_of(facts: DataFrame) -> DataFrame:
    high = F.col("risk_category") == F.lit("High Risk")
    other_ppv = F.when(~high | F.col("risk_category").isNull(), F.col("price_per_volume"))
    return facts.groupBy("seller_location").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.coalesce(high, F.lit(False))).alias("high_risk"),
        F.median(other_ppv).alias("median_price_per_volume"),
    )


def preview_listings(spark: SparkSession, data_dir: str, threshold: float = 250.0, n: int = 5) -> DataFrame:
    facts = listing_facts(spark, data_dir)
    return (
        facts.filter(F.col("price") > F.lit(threshold))
        .orderBy("item_id")
        .limit(n)
        .select("item_id", "title", "price", "price_per_volume", "volume_count", "risk_category")
    )
