"""Exploratory profiling of the listing facts.

Every report is one or two aggregations.  Wide reports unpivot first (one row
per column and value) so a single grouped aggregate covers every column in one
scan.  Quantiles use Spark's exact ``percentile`` (linear interpolation), whose
buffer per group holds one counter per distinct value; prices have cent
resolution and a bounded range, so that buffer stays small however many rows a
group has.  ``approx_quantiles`` offers the sketch-based form for unbounded
value domains.  Rounding to a number of decimals is half-to-even.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomescope.session import ship_package

QUARTILES = [0.25, 0.5, 0.75]


def stack(df: DataFrame, columns: list[str], name_col: str = "column_name", value_col: str = "value",
          cast: str = "double", keep: list[str] | None = None) -> DataFrame:
    """Unpivots ``columns`` into (name, value) rows, keeping the ``keep`` columns."""
    keep = keep or []
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(cast).alias(value_col)) for c in columns])
    ).alias("_pair")
    return df.select(*keep, pairs).select(*keep, f"_pair.{name_col}", f"_pair.{value_col}")


def broadcast_if_few(groups: DataFrame, most: int = 10_000) -> DataFrame:
    """Rows about groups, made ready to be joined to the rows of those groups.

    Few groups mean many rows for each, which a join by shuffle would send to a
    few tasks; up to ``most`` rows are therefore computed here and broadcast.
    More groups are left to an ordinary join.
    """
    rows = groups.take(most + 1)
    return groups if len(rows) > most else F.broadcast(groups.sparkSession.createDataFrame(rows, groups.schema))


def describe(df: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of ``value`` per group."""
    v = F.col(value)
    q = F.percentile(v, QUARTILES)
    return (
        df.groupBy(*by)
        .agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            q.alias("_q"),
            F.max(v).alias("max"),
        )
        .select(*by, "n", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                F.col("_q")[2].alias("q75"), "max")
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Null count and percentage (1 decimal) per column, largest first."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    long = stack(counts, df.columns, "column_name", "missing_count", cast="long", keep=["_rows"])
    pct = F.when(F.col("_rows") > 0, F.bround(F.lit(100.0) * F.col("missing_count") / F.col("_rows"), 1))
    return long.select("column_name", "missing_count", pct.alias("missing_pct")).orderBy(
        F.desc("missing_count"), "column_name"
    )


def value_counts(df: DataFrame, columns: list[str], scope: Column | None = None) -> DataFrame:
    """Rows per non-null value of each column, share of all rows of the scope
    (2 decimals) and the number of distinct non-null values per column."""
    scope = scope if scope is not None else F.lit("all")
    scoped = df.withColumn("scope", scope)
    long = stack(scoped, columns, cast="string", keep=["scope"])
    counts = long.filter(F.col("value").isNotNull()).groupBy("scope", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = scoped.groupBy("scope").agg(F.count(F.lit(1)).alias("_rows"))
    from pyspark.sql import Window

    per_column = Window.partitionBy("scope", "column_name")
    return counts.join(totals, "scope").select(
        "scope",
        "column_name",
        "value",
        "n",
        F.bround(F.lit(100.0) * F.col("n") / F.col("_rows"), 2).alias("share_pct"),
        F.count(F.lit(1)).over(per_column).alias("n_distinct"),
    )


def group_stats(df: DataFrame, by: str, value: str, decimals: int = 2) -> DataFrame:
    """Count, mean, median, sample std, min and max per group, rounded."""
    v = F.col(value)

    def r(c: Column) -> Column:
        return F.bround(c, decimals)

    return (
        df.groupBy(by)
        .agg(
            F.count(v).alias("n"),
            r(F.avg(v)).alias("mean"),
            r(F.median(v)).alias("median"),
            r(F.stddev_samp(v)).alias("std"),
            r(F.min(v)).alias("min"),
            r(F.max(v)).alias("max"),
        )
        .orderBy(F.desc("n"), by)
    )


def category_price_summary(df: DataFrame, features: list[str], value: str = "price") -> DataFrame:
    """Count, mean and median of ``value`` for each value of each feature; absent
    features are skipped."""
    present = [f for f in features if f in df.columns]
    long = stack(df.withColumn("_v", F.col(value).cast("double")), present, "feature", "value", cast="string", keep=["_v"])
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bround(F.avg("_v"), 2).alias("mean_price"),
            F.bround(F.median("_v"), 2).alias("median_price"),
        )
        .orderBy("feature", F.desc("mean_price"), "value")
    )


def crosstab(df: DataFrame, row: str, col: str, normalize: bool) -> DataFrame:
    """Contingency counts of ``row`` against the non-null values of ``col``,
    empty cells as 0, optionally with row shares (3 decimals).

    Every value of ``row`` gets a cell for each value of ``col`` seen anywhere.
    Both are small categorical domains.
    """
    counts = df.groupBy(row, F.col(col).alias("value")).count()
    values = [r.value for r in counts.select("value").distinct().orderBy("value").collect() if r.value is not None]
    every = F.array(*(F.lit(v) for v in values)).cast("array<string>")
    cells = df.select(row).distinct().select(row, F.explode(every).alias("value"))
    counts = counts.select(F.col(row).alias("_row"), F.col("value").cast("string").alias("_value"), "count")
    same = F.col(row).eqNullSafe(F.col("_row")) & (F.col("value") == F.col("_value"))
    long = cells.join(counts, same, "left").select(row, "value", F.coalesce("count", F.lit(0)).alias("n"))
    if normalize:
        from pyspark.sql import Window

        total = F.sum("n").over(Window.partitionBy(row))
        share = F.when(total > 0, F.bround(F.col("n") / total, 3)).otherwise(F.lit(0.0))
    else:
        share = F.lit(None).cast("double")
    return long.select(row, "value", "n", share.alias("share"))


def histogram(df: DataFrame, measure: str, value: str, bins: int = 40) -> DataFrame:
    """Equal-width bins from min to max (the last bin closed); empty bins give 0.
    A constant column spans value - 0.5 to value + 0.5."""
    stats = df.groupBy(measure).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(
        measure,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    stats = broadcast_if_few(stats)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    bucket = F.least(F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
    counts = (
        df.join(stats, measure)
        .select(measure, bucket.alias("bin"))
        .groupBy(measure, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.select(measure, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (
        grid.join(counts, [measure, "bin"], "left")
        .select(
            measure,
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
            F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def density_curve(df: DataFrame, measure: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth ``s * n^(-1/5)``.

    Values are first reduced to (value, count) pairs.  Each task then adds its
    values' kernels to all grid points in one NumPy computation and emits one
    partial sum per grid point; the partial sums are added by a grouped
    aggregate.  No (value, grid point) pair is ever materialised as a row.
    """
    spark = df.sparkSession
    ship_package(spark)
    stats_rows = (
        df.groupBy(measure)
        .agg(F.count(value).alias("n"), F.stddev_samp(value).alias("s"), F.min(value).alias("lo"), F.max(value).alias("hi"))
        .collect()
    )
    grids = {}
    for r in stats_rows:
        if r["n"] is None or r["n"] < 2 or r["s"] is None or r["s"] == 0:
            continue
        h = r["s"] * r["n"] ** (-0.2)
        grids[r[measure]] = (float(h), int(r["n"]), np.linspace(r["lo"] - 3 * h, r["hi"] + 3 * h, points))
    schema = T.StructType(
        [T.StructField(measure, T.StringType()), T.StructField("point", T.IntegerType()), T.StructField("partial", T.DoubleType())]
    )
    if not grids:
        return spark.createDataFrame([], "measure string, point int, x double, density double").withColumnRenamed("measure", measure)
    grid_b = spark.sparkContext.broadcast(grids)
    pairs = df.filter(F.col(measure).isin(list(grids))).groupBy(measure, value).agg(F.count(F.lit(1)).alias("c"))

    def partial_sums(batches):
        g = grid_b.value
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            for m, part in pdf.groupby(measure):
                h, _, xs = g[m]
                z = (xs[None, :] - part[value].to_numpy()[:, None]) / h
                k = np.exp(-0.5 * z * z) * part["c"].to_numpy()[:, None]
                acc[m] = acc.get(m, 0) + k.sum(axis=0)
        for m, sums in acc.items():
            yield pd.DataFrame({measure: m, "point": np.arange(1, len(sums) + 1, dtype=np.int32), "partial": sums})

    summed = pairs.mapInPandas(partial_sums, schema).groupBy(measure, "point").agg(F.sum("partial").alias("s"))
    meta = spark.createDataFrame(
        [(m, i + 1, float(x), h, n) for m, (h, n, xs) in grids.items() for i, x in enumerate(xs)],
        f"{measure} string, point int, x double, h double, n long",
    )
    norm = F.col("s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return meta.join(summed, [measure, "point"]).select(measure, "point", "x", norm.alias("density"))


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, whiskers at the last value within 1.5 IQR, and the outlier count."""
    q = (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile(value, QUARTILES).alias("_q"))
        .select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    )
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    return (
        df.join(broadcast_if_few(q), by)
        .groupBy(by, "n", "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(v >= lo, v)).alias("lower_whisker"),
            F.max(F.when(v <= hi, v)).alias("upper_whisker"),
            F.count_if((v < lo) | (v > hi)).alias("outliers"),
        )
    )


def approx_quantiles(df: DataFrame, by: str, value: str, probs: list[float], accuracy: int = 1000,
                     all_label: str = "ALL") -> DataFrame:
    """Sketch-based quantiles per group and over all rows (a rollup), with the
    group size; the rank error is at most ``1 / accuracy`` of the group size."""
    rolled = df.rollup(by).agg(
        F.grouping(by).alias("_all"),
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_q"),
    )
    real = rolled.filter((F.col("_all") == 1) | F.col(by).isNotNull())
    grp = F.when(F.col("_all") == 1, F.lit(all_label)).otherwise(F.col(by))
    pq = F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("q")))
    return real.select(grp.alias("grp"), "n", pq.alias("pq")).select(
        "grp", F.col("pq.p").alias("p"), "n", F.col("pq.q").alias("price_q")
    )
