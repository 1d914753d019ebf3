"""Reference SQL (DuckDB dialect) for the price-feature and stand-in prediction reports."""

from __future__ import annotations

from tomescope.plans.profiling_sql import BASE

FEATURES = f"""
features AS (
  SELECT item_id, title_length, title_word_count, volume_count,
    CAST(CASE WHEN volume_count = 1 THEN 1 WHEN volume_count >= 2 AND volume_count <= 5 THEN 2
              WHEN volume_count >= 6 AND volume_count <= 15 THEN 3 ELSE 4 END AS INTEGER) AS volume_tier_encoded,
    CAST(coalesce(CASE condition WHEN 'Acceptable' THEN 1 WHEN 'Used' THEN 2 WHEN 'Good' THEN 3 WHEN 'Very Good' THEN 4
              WHEN 'Like New' THEN 5 WHEN 'New' THEN 6 WHEN 'Brand New' THEN 7 END, 3) AS INTEGER) AS condition_encoded,
    currency, seller_location,
    CAST(is_boxset AS INTEGER) AS is_boxset,
    CAST(boxset_side_story_edition_included AS INTEGER) AS boxset_side_story_edition_included,
    CAST(standalone_side_story_edition AS INTEGER) AS standalone_side_story_edition,
    CAST(is_special_edition AS INTEGER) AS is_special_edition,
    CAST(price AS DOUBLE) AS price
  FROM eligible
)"""

PRICE_FEATURES_SQL = f"{BASE}, {FEATURES} SELECT * FROM features"

TRAINING_GATE_SQL = f"""
{BASE}, {FEATURES}
SELECT count(*) AS rows_in, count(*) FILTER (WHERE price IS NULL) AS null_target_dropped,
  count(*) FILTER (WHERE price < 0) AS negative_price,
  count(*) FILTER (WHERE price IS NOT NULL AND (title_length IS NULL OR title_word_count IS NULL OR volume_count IS NULL
    OR volume_tier_encoded IS NULL OR condition_encoded IS NULL OR currency IS NULL OR seller_location IS NULL
    OR is_boxset IS NULL OR boxset_side_story_edition_included IS NULL OR standalone_side_story_edition IS NULL
    OR is_special_edition IS NULL)) AS missing_feature_rows,
  count(*) FILTER (WHERE price IS NOT NULL AND volume_count < 0) AS negative_volume_count,
  (count(*) FILTER (WHERE price < 0) = 0
   AND count(*) FILTER (WHERE price IS NOT NULL AND (title_length IS NULL OR title_word_count IS NULL OR volume_count IS NULL
    OR volume_tier_encoded IS NULL OR condition_encoded IS NULL OR currency IS NULL OR seller_location IS NULL
    OR is_boxset IS NULL OR boxset_side_story_edition_included IS NULL OR standalone_side_story_edition IS NULL
    OR is_special_edition IS NULL)) = 0
   AND count(*) FILTER (WHERE price IS NOT NULL AND volume_count < 0) = 0) AS passed
FROM features
"""

STAND_IN = f"""
{BASE}, {FEATURES},
scored AS (SELECT item_id, volume_count, price AS actual, 8 + 6 * volume_count AS predicted FROM features WHERE price > 0)"""

REGRESSION_METRICS_SQL = f"""
{STAND_IN}
SELECT 'stand_in' AS model_type, count(*) AS n,
  1 - sum((actual - predicted) ^ 2) / sum((actual - (SELECT avg(actual) FROM scored)) ^ 2) AS r2,
  avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  avg(abs(actual - predicted) / abs(actual)) AS mape,
  100 * avg(abs(predicted - actual) / CASE WHEN (abs(actual) + abs(predicted)) / 2 = 0 THEN 1e-10
                                         ELSE (abs(actual) + abs(predicted)) / 2 END) AS smape
FROM scored
"""

PRICE_RESIDUALS_SQL = f"""
{STAND_IN}
SELECT s.item_id, f.title, f.is_special_edition, f.is_boxset, s.volume_count, s.actual, s.predicted,
  s.actual - s.predicted AS residual, abs(s.actual - s.predicted) AS abs_error,
  100 * abs(s.actual - s.predicted) / s.actual AS ape_pct
FROM scored s JOIN facts f ON f.item_id = s.item_id
"""

WORST_ERRORS_SQL = f"""
SELECT item_id, title, actual, predicted, abs_error, ape_pct FROM ({PRICE_RESIDUALS_SQL})
ORDER BY abs_error DESC, item_id LIMIT 10
"""


def _mode(col: str) -> str:
    return (f"(SELECT {col} FROM priced_features WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} LIMIT 1) AS {col}")


BASELINE_ROW_SQL = f"""
{BASE}, {FEATURES}, priced_features AS (SELECT * FROM features WHERE price IS NOT NULL)
SELECT
  (SELECT quantile_cont(CAST(title_length AS DOUBLE), 0.5) FROM priced_features) AS title_length,
  (SELECT quantile_cont(CAST(title_word_count AS DOUBLE), 0.5) FROM priced_features) AS title_word_count,
  (SELECT quantile_cont(volume_count, 0.5) FROM priced_features) AS volume_count,
  (SELECT quantile_cont(CAST(volume_tier_encoded AS DOUBLE), 0.5) FROM priced_features) AS volume_tier_encoded,
  (SELECT quantile_cont(CAST(condition_encoded AS DOUBLE), 0.5) FROM priced_features) AS condition_encoded,
  {_mode('currency')}, {_mode('seller_location')}, {_mode('is_boxset')},
  {_mode('boxset_side_story_edition_included')}, {_mode('standalone_side_story_edition')},
  {_mode('is_special_edition')}
"""

ROBUST_SCALE_SQL = f"""
{BASE}, {FEATURES}, priced_features AS (SELECT * FROM features WHERE price IS NOT NULL),
long AS (
  {" UNION ALL ".join(f"SELECT item_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM priced_features" for c in [
      "title_length", "title_word_count", "volume_count", "volume_tier_encoded", "condition_encoded",
      "is_boxset", "boxset_side_story_edition_included", "standalone_side_story_edition", "is_special_edition"])}
),
div AS (
  SELECT feature, CASE WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) = 0 THEN 1.0
                       ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END AS divisor
  FROM long GROUP BY feature
)
SELECT l.item_id, l.feature, l.value, d.divisor, l.value / d.divisor AS scaled FROM long l JOIN div d USING (feature)
"""
