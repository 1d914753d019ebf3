"""URL verdicts: curated host and path rules, and boosted trees for the rest.

The URLs that a rule decides are the labelled examples.  The trees learn from
lexical features of them what a blocked URL looks like, and judge all others.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomescope.llm.expressions import bound
from tomescope.sources.tables import new_run_dir, write_table

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_parts", "hyphens", "suffix_urls", "suffix_blocked"]
FOLDS = 5
#: Statistics of up to so many suffixes, a few MB, are sent to every task.
BROADCAST_SUFFIXES = 50_000


def _after_scheme(url: Column) -> Column:
    return F.when(url.contains("://"), F.regexp_replace(url, r"^[\s\S]*?://", "")).otherwise("")


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, rest = rule.partition("/")
        own = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(own & path.startswith(f"/{rest}"), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def entropy(letters: Column) -> Column:
        shares = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters))
        return F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))

    return {
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda p: p != "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]+", "")) / size,
        "entropy": F.coalesce(bound(F.filter(F.split(url, ""), lambda c: c != ""), entropy), F.lit(0.0)),
        "parameters": (F.size(F.split(url, "[?&][^=&#]+=", -1)) - 1).cast("double"),
        "host_parts": F.size(F.split(host, r"\.")).cast("double"),
        "hyphens": (F.size(F.split(host, "-", -1)) - 1).cast("double"),
    }


def with_suffix_statistics(judged: DataFrame) -> DataFrame:
    """Adds ``suffix_urls`` and ``suffix_blocked``, what is known of a host's last part.

    The share that rules block under a suffix would give away the label of the URLs it
    was counted on.  Hosts are therefore dealt into ``FOLDS`` parts, and a URL with a
    rule gets the share of the other parts.
    """
    judged = judged.withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(FOLDS)))
    counts = [F.count("*").alias("urls"), F.count("ruled").alias("ruled"), F.count_if(F.col("ruled") == "block").alias("blocked")]
    parts = judged.groupBy("suffix", "fold").agg(*counts)
    suffixes = parts.groupBy("suffix").agg(
        F.sum("urls").alias("urls"),
        F.sum("ruled").alias("n_ruled"),
        F.sum("blocked").alias("n_blocked"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("ruled", "blocked")))).alias("parts"),
    )
    suffixes = write_table(suffixes, f"{new_run_dir(judged.sparkSession, 'url_suffixes')}/suffixes")
    few = suffixes.count() <= BROADCAST_SUFFIXES
    own = F.when(F.col("ruled").isNotNull(), F.col("parts")[F.col("fold")])
    ruled = F.col("n_ruled") - F.coalesce(own["ruled"], F.lit(0))
    blocked = F.col("n_blocked") - F.coalesce(own["blocked"], F.lit(0))
    return (
        judged.join(F.broadcast(suffixes) if few else suffixes, "suffix")
        .withColumns({"suffix_urls": F.log1p(F.col("urls").cast("double")), "suffix_blocked": (blocked + 1) / (ruled + 2)})
        .drop("fold", "urls", "n_ruled", "n_blocked", "parts")
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], *, max_labelled: int = 20_000) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    ``rules`` are pairs of a verdict, ``allow`` or ``block``, and a host with a
    path, such as ``example.com/en/``.  A rule fits its host and all subdomains.
    The trees are trained on about ``max_labelled`` URLs with a rule, chosen by
    hash.  Without examples of both verdicts, URLs without a rule are allowed.

    A null URL, or one without ``://``, has an empty host and path and is judged by
    the trees.  Repeated rows are judged alike, an empty table gives an empty table,
    and other columns are not read.
    """
    folder = new_run_dir(pages.sparkSession, "url_filter")
    host, path = F.col("host"), F.col("path")
    judged = (
        pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("found", matching_rule(host, path, rules))
        .select("*", "found.rule", F.col("found.verdict").alias("ruled"), F.substring_index("host", ".", -1).alias("suffix"))
        .drop("found")
    )
    described = with_suffix_statistics(judged).withColumns(lexical_features(F.col("url"), host, path))
    table = write_table(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described).drop(*FEATURES, "url"), f"{folder}/urls")

    label = (F.col("ruled") == "block").cast("double").alias("label")
    labelled = table.filter("ruled is not null").select("page_id", "features", label)
    share = min(1.0, max_labelled / max(labelled.count(), 1))
    place = F.pmod(F.xxhash64("page_id"), F.lit(2**62)) / 2**62
    sample = write_table(labelled.filter(place <= share), f"{folder}/labelled").coalesce(4)
    if sample.select("label").distinct().count() < 2:
        scored = table.withColumn("block_probability", F.lit(0.0))
    else:
        model = GBTClassifier(maxIter=20, maxDepth=4, seed=1).fit(sample)
        scored = model.transform(table).withColumn("block_probability", F.get(vector_to_array("probability"), F.lit(1)))
    learned = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_probability")
