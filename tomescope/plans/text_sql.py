"""Reference SQL (DuckDB dialect) for the classifier input and its rule labels.

Blank text is text made only of Unicode white space (the White_Space property:
tab to carriage return, space, next line, no-break space, the Ogham space, the
en quad to hair space range, line and paragraph separators, the narrow and
medium mathematical spaces and the ideographic space).
"""

from __future__ import annotations

from tomescope.plans.facts_sql import SCORE_LISTING_RISK_SQL, STAGING_SQL

WHITE_SPACE = r"[\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CLEAN_TEXT_PAIR_SQL = f"""
WITH a AS (SELECT item_id, title, description, text_risk_score FROM ({STAGING_SQL}) JOIN ({SCORE_LISTING_RISK_SQL}) USING (item_id))
SELECT item_id, coalesce(title, '') AS title, coalesce(description, '') AS description, text_risk_score
FROM a
WHERE NOT (coalesce(regexp_matches(title, '^{WHITE_SPACE}*$'), true)
           AND coalesce(regexp_matches(description, '^{WHITE_SPACE}*$'), true))
"""

WEAK_RISK_LABELS_SQL = f"""
WITH c AS ({CLEAN_TEXT_PAIR_SQL}),
l AS (SELECT item_id, CAST(text_risk_score > 0 AS INTEGER) AS label FROM c)
SELECT item_id, label,
  CAST(count(*) FILTER (WHERE label = 0) OVER () AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE label = 1) OVER (), 0) AS pos_weight
FROM l
"""
