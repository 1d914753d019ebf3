"""Reference SQL (DuckDB dialect) for the profiling reports over the facts.

Each constant builds on the reference fact table (``LISTING_FACTS_SQL``).
Rounding to decimals is half-to-even (``round_even``), as in the Spark jobs.
"""

from __future__ import annotations

from tomescope.plans.facts_sql import LISTING_FACTS_SQL

NUMERIC_FACT_COLUMNS = [
    "title_length", "title_word_count", "price", "price_per_volume", "volume_number",
    "volume_number_end", "volume_count", "text_risk_score", "price_risk_score", "total_risk_score",
]
FACT_COLUMNS = [
    "item_id", "title", "title_length", "title_word_count", "currency", "condition", "seller_location",
    "is_boxset", "is_special_edition", "boxset_side_story_edition_included", "standalone_side_story_edition",
    "price", "price_per_volume", "volume_number", "volume_number_end", "volume_count", "text_risk_score",
    "price_risk_score", "total_risk_score", "risk_category", "volume_confidence",
]
CATEGORICAL = ["condition", "currency", "seller_location", "risk_category", "volume_confidence"]
SUMMARY_FEATURES = [
    "condition", "is_special_edition", "is_boxset", "boxset_side_story_edition_included",
    "standalone_side_story_edition", "seller_location",
]

FACTS = f"facts AS ({LISTING_FACTS_SQL})"
ELIGIBLE = (
    "eligible AS (SELECT * FROM facts WHERE risk_category IS DISTINCT FROM 'High Risk' "
    "AND volume_confidence IS DISTINCT FROM 'low')"
)
PRICED = "priced AS (SELECT *, CAST(price AS DOUBLE) AS p FROM eligible WHERE price IS NOT NULL)"
BASE = f"WITH {FACTS}, {ELIGIBLE}, {PRICED}"


def _long(subset: str, source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{subset}' AS subset, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {source}"
        for c in NUMERIC_FACT_COLUMNS
    )


_GRID = ", ".join(
    [f"('{s}', '{c}')" for s in ("all", "special") for c in NUMERIC_FACT_COLUMNS]
    + ["('eligible_price', 'price')", "('eligible_log_price', 'log_price')"]
)

DESCRIBE_PRICES_SQL = f"""
{BASE},
special AS (SELECT * FROM facts WHERE is_special_edition),
long AS (
  {_long('all', 'facts')} UNION ALL {_long('special', 'special')}
  UNION ALL SELECT 'eligible_price', 'price', CAST(price AS DOUBLE) FROM eligible
  UNION ALL SELECT 'eligible_log_price', 'log_price', ln(1 + CAST(price AS DOUBLE)) FROM eligible
),
grid AS (SELECT * FROM (VALUES {_GRID}) g(subset, column_name))
SELECT g.subset, g.column_name, count(l.value) AS n, avg(l.value) AS mean, stddev_samp(l.value) AS std,
  min(l.value) AS min, quantile_cont(l.value, 0.25) AS q25, quantile_cont(l.value, 0.5) AS q50,
  quantile_cont(l.value, 0.75) AS q75, max(l.value) AS max
FROM grid g LEFT JOIN long l ON g.subset = l.subset AND g.column_name = l.column_name
GROUP BY g.subset, g.column_name
"""

MISSING_SUMMARY_SQL = f"""
WITH {FACTS},
counts AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, count(*) AS total FROM facts" for c in FACT_COLUMNS)})
SELECT column_name, missing_count,
  CASE WHEN total > 0 THEN round_even(100.0 * missing_count / total, 1) END AS missing_pct
FROM counts ORDER BY missing_count DESC, column_name
"""


def _value_counts(scope: str, source: str) -> str:
    parts = []
    for c in CATEGORICAL:
        parts.append(
            f"""SELECT '{scope}' AS scope, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n,
  round_even(100.0 * count(*) / (SELECT count(*) FROM {source}), 2) AS share_pct,
  (SELECT count(DISTINCT {c}) FROM {source}) AS n_distinct
FROM {source} WHERE {c} IS NOT NULL GROUP BY {c}"""
        )
    return " UNION ALL ".join(parts)


VALUE_COUNTS_SQL = f"""
{BASE}
{_value_counts('all', 'facts')} UNION ALL {_value_counts('eligible', 'eligible')}
"""

COUNTRY_PRICE_STATS_SQL = f"""
{BASE}
SELECT seller_location, count(*) AS n, round_even(avg(p), 2) AS mean, round_even(quantile_cont(p, 0.5), 2) AS median,
  round_even(stddev_samp(p), 2) AS std, round_even(min(p), 2) AS min, round_even(max(p), 2) AS max
FROM priced WHERE seller_location IS NOT NULL GROUP BY seller_location ORDER BY n DESC, seller_location
"""

CATEGORY_PRICE_SUMMARY_SQL = f"""
{BASE}
{" UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS value, count(*) AS n, round_even(avg(p), 2) AS mean_price, round_even(quantile_cont(p, 0.5), 2) AS median_price FROM priced WHERE {f} IS NOT NULL GROUP BY {f}" for f in SUMMARY_FEATURES)}
"""

US_VS_FOREIGN_RATES_SQL = f"""
{BASE}
SELECT coalesce(seller_location = 'US', false) AS is_us, count(*) AS n,
  round_even(avg(CAST(is_special_edition AS DOUBLE)), 3) AS special_rate,
  round_even(avg(CAST(is_boxset AS DOUBLE)), 3) AS boxset_rate,
  round_even(avg(volume_count), 3) AS mean_volume_count
FROM eligible GROUP BY 1
"""


def _crosstab(table: str, col: str, shares: bool) -> str:
    share = (
        "CASE WHEN sum(coalesce(c.n, 0)) OVER (PARTITION BY r.is_us) > 0 THEN "
        "round_even(coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY r.is_us), 3) ELSE 0.0 END"
        if shares
        else "CAST(NULL AS DOUBLE)"
    )
    return f"""SELECT '{table}' AS table_name, r.is_us, v.value, coalesce(c.n, 0) AS n, {share} AS share
FROM (SELECT DISTINCT is_us FROM tagged WHERE {col} IS NOT NULL) r
CROSS JOIN (SELECT DISTINCT {col} AS value FROM tagged WHERE {col} IS NOT NULL) v
LEFT JOIN (SELECT is_us, {col} AS value, count(*) AS n FROM tagged WHERE {col} IS NOT NULL GROUP BY 1, 2) c
  ON c.is_us = r.is_us AND c.value = v.value"""


US_CROSSTABS_SQL = f"""
{BASE}, tagged AS (SELECT *, coalesce(seller_location = 'US', false) AS is_us FROM eligible)
{_crosstab('condition', 'condition', True)} UNION ALL {_crosstab('currency', 'currency', False)}
"""

TOP_TAIL_COUNTRY_MIX_SQL = f"""
{BASE}, t AS (SELECT quantile_cont(p, 0.95) AS threshold FROM priced),
tail_total AS (SELECT count(*) AS k FROM priced, t WHERE p >= t.threshold),
overall AS (SELECT count(*) AS k FROM priced)
SELECT seller_location, t.threshold,
  count(*) FILTER (WHERE p >= t.threshold) AS tail_n,
  round_even(100.0 * count(*) FILTER (WHERE p >= t.threshold) / (SELECT k FROM tail_total), 2) AS tail_pct,
  count(*) AS overall_n,
  round_even(100.0 * count(*) / (SELECT k FROM overall), 2) AS overall_pct
FROM priced, t WHERE seller_location IS NOT NULL GROUP BY seller_location, t.threshold
"""

PRICE_HISTOGRAM_SQL = f"""
{BASE},
m AS (SELECT 'price' AS measure, p AS v FROM priced UNION ALL SELECT 'log_price', ln(1 + p) FROM priced),
s AS (
  SELECT measure, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM m GROUP BY measure
),
b AS (
  SELECT m.measure, least(CAST(floor((m.v - s.lo) / ((s.hi - s.lo) / 40.0)) AS INTEGER) + 1, 40) AS bin
  FROM m JOIN s USING (measure)
),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT s.measure, g.bin, s.lo + (g.bin - 1) * ((s.hi - s.lo) / 40.0) AS lower,
  CASE WHEN g.bin = 40 THEN s.hi ELSE s.lo + g.bin * ((s.hi - s.lo) / 40.0) END AS upper,
  coalesce(c.n, 0) AS n
FROM s CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41)) g
LEFT JOIN c ON c.measure = s.measure AND c.bin = g.bin
"""


def _box(grouping: str) -> str:
    return f"""SELECT '{grouping}' AS grouping, q.value, q.n, q.q1, q.median, q.q3,
  min(x.p) FILTER (WHERE x.p >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(x.p) FILTER (WHERE x.p <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE x.p < q.q1 - 1.5 * (q.q3 - q.q1) OR x.p > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT CAST({grouping} AS VARCHAR) AS value, count(*) AS n, quantile_cont(p, 0.25) AS q1,
             quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3
      FROM priced WHERE {grouping} IS NOT NULL GROUP BY 1) q
JOIN (SELECT CAST({grouping} AS VARCHAR) AS value, p FROM priced WHERE {grouping} IS NOT NULL) x ON x.value = q.value
GROUP BY q.value, q.n, q.q1, q.median, q.q3"""


PRICE_BOX_STATS_SQL = f"""
{BASE}
{_box('condition')} UNION ALL {_box('is_boxset')} UNION ALL {_box('is_special_edition')}
"""
