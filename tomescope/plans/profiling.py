"""Profiling reports over the listing facts, each a job of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.operators import profiling as PR
from tomescope.operators.analysis import FACT_COLUMNS
from tomescope.plans.facts import eligible, listing_facts
from tomescope.sources.tables import new_run_dir

NUMERIC_FACT_COLUMNS = [
    "title_length", "title_word_count", "price", "price_per_volume", "volume_number",
    "volume_number_end", "volume_count", "text_risk_score", "price_risk_score", "total_risk_score",
]
CATEGORICAL_FACT_COLUMNS = ["condition", "currency", "seller_location", "risk_category", "volume_confidence"]
SUMMARY_FEATURES = [
    "condition", "is_special_edition", "is_boxset", "boxset_side_story_edition_included",
    "standalone_side_story_edition", "seller_location",
]


def priced_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible(listing_facts(spark, data_dir)).filter(F.col("price").isNotNull())


def is_us(col: str = "seller_location"):
    return F.coalesce(F.col(col) == F.lit("US"), F.lit(False))


def describe_prices_of(facts: DataFrame) -> DataFrame:
    all_rows = PR.stack(facts, NUMERIC_FACT_COLUMNS, keep=[]).withColumn("subset", F.lit("all"))
    special = PR.stack(facts.filter(F.col("is_special_edition") == F.lit(True)), NUMERIC_FACT_COLUMNS).withColumn(
        "subset", F.lit("special")
    )
    elig = eligible(facts).select(F.col("price").cast("double").alias("p"))
    eprice = elig.select(F.lit("eligible_price").alias("subset"), F.lit("price").alias("column_name"), F.col("p").alias("value"))
    elog = elig.select(F.lit("eligible_log_price").alias("subset"), F.lit("log_price").alias("column_name"),
                       F.log1p("p").alias("value"))
    stacked = all_rows.unionByName(special).unionByName(eprice).unionByName(elog)
    stats = PR.describe(stacked, ["subset", "column_name"])
    spark = facts.sparkSession
    grid = spark.createDataFrame(
        [(s, c) for s in ("all", "special") for c in NUMERIC_FACT_COLUMNS]
        + [("eligible_price", "price"), ("eligible_log_price", "log_price")],
        "subset string, column_name string",
    )
    out = grid.join(stats, ["subset", "column_name"], "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_prices_of(listing_facts(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.missing_summary(listing_facts(spark, data_dir).select(*FACT_COLUMNS))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = listing_facts(spark, data_dir)
    both = facts.withColumn("scope", F.lit("all")).unionByName(eligible(facts).withColumn("scope", F.lit("eligible")))
    return PR.value_counts(both, CATEGORICAL_FACT_COLUMNS, F.col("scope"))


def country_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = priced_eligible(spark, data_dir).filter(F.col("seller_location").isNotNull())
    return PR.group_stats(rows.withColumn("price", F.col("price").cast("double")), "seller_location", "price")


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.category_price_summary(priced_eligible(spark, data_dir), SUMMARY_FEATURES)


def us_vs_foreign_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = eligible(listing_facts(spark, data_dir)).withColumn("is_us", is_us())

    def share(c: str):
        return F.bround(F.avg(F.col(c).cast("double")), 3)

    return rows.groupBy("is_us").agg(
        F.count(F.lit(1)).alias("n"),
        share("is_special_edition").alias("special_rate"),
        share("is_boxset").alias("boxset_rate"),
        F.bround(F.avg("volume_count"), 3).alias("mean_volume_count"),
    )


def us_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = eligible(listing_facts(spark, data_dir)).withColumn("is_us", is_us())
    cond = PR.crosstab(rows, "is_us", "condition", normalize=True).withColumn("table_name", F.lit("condition"))
    cur = PR.crosstab(rows, "is_us", "currency", normalize=False).withColumn("table_name", F.lit("currency"))
    return cond.unionByName(cur).select("table_name", "is_us", "value", "n", "share")


def top_tail_country_mix(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    rows = priced_eligible(spark, data_dir).withColumn("price", F.col("price").cast("double"))
    threshold = rows.agg(F.percentile("price", q)).collect()[0][0]
    if threshold is None:
        return rows.select(
            "seller_location", F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tail_n"),
            F.lit(None).cast("double").alias("tail_pct"), F.lit(0).cast("long").alias("overall_n"),
            F.lit(None).cast("double").alias("overall_pct"),
        ).limit(0)
    tail = F.col("price") >= F.lit(threshold)
    per = rows.groupBy("seller_location").agg(F.count_if(tail).alias("tail_n"), F.count(F.lit(1)).alias("overall_n"))
    from pyspark.sql import Window

    everything = Window.partitionBy()
    tail_total = F.sum("tail_n").over(everything)
    total = F.sum("overall_n").over(everything)
    return per.select(
        "seller_location",
        F.lit(float(threshold)).alias("threshold"),
        "tail_n",
        F.bround(100.0 * F.col("tail_n") / tail_total, 2).alias("tail_pct"),
        "overall_n",
        F.bround(100.0 * F.col("overall_n") / total, 2).alias("overall_pct"),
    ).filter(F.col("seller_location").isNotNull())


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = priced_eligible(spark, data_dir).select(F.col("price").cast("double").alias("p"))
    return rows.select(F.lit("price").alias("measure"), F.col("p").alias("v")).unionByName(
        rows.select(F.lit("log_price").alias("measure"), F.log1p("p").alias("v"))
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.histogram(measures(spark, data_dir), "measure", "v", 40)


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.density_curve(measures(spark, data_dir), "measure", "v", 200)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = priced_eligible(spark, data_dir).withColumn("price", F.col("price").cast("double"))
    parts = []
    for g in ("condition", "is_boxset", "is_special_edition"):
        sub = rows.filter(F.col(g).isNotNull()).select(F.col(g).cast("string").alias("value"), "price")
        parts.append(PR.box_stats(sub, "value", "price").withColumn("grouping", F.lit(g)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("grouping", "value", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approx_quantiles(priced_eligible(spark, data_dir), "seller_location", "price", [0.05, 0.25, 0.5, 0.75, 0.95])


REPORTS = {
    "describe_prices": describe_prices,
    "missing_summary": missing_summary,
    "value_counts": value_counts,
    "country_price_stats": country_price_stats,
    "category_price_summary": category_price_summary,
    "us_vs_foreign_rates": us_vs_foreign_rates,
    "us_crosstabs": us_crosstabs,
    "top_tail_country_mix": top_tail_country_mix,
    "price_histogram": price_histogram,
    "price_density": price_density,
    "price_box_stats": price_box_stats,
}


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every profiling report over the facts and writes each as a Parquet
    report table; returns one row per report with its location and row count."""
    run = new_run_dir(spark, "profile_listings")
    done = []
    for name, report in REPORTS.items():
        path = f"{run}/{name}"
        report(spark, data_dir).write.mode("overwrite").parquet(path)
        done.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(done, "report string, path string, rows long")
