"""Column expressions for the listing rules.

Each function maps Columns to a Column and uses only Spark built-ins, so every
rule stays in the JVM, is code-generated and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tomescope.functions import patterns as P


def matches(col: Column, body: str) -> Column:
    """Case-insensitive regex test; null in gives null out."""
    return col.rlike(P.rule(body))


def contains_any(col: Column, terms: tuple[str, ...]) -> Column:
    """Case-insensitive substring test against a term list; null in gives null out."""
    return col.rlike(P.rule(P.any_term(terms)))


def extract_number(col: Column, body: str, group: int = 1) -> Column:
    """Leftmost match of a rule, one capture group read as a double; null when absent."""
    return F.regexp_extract(col, P.rule(body), group).try_cast("double")


def space_trim(col: Column) -> Column:
    """Removes leading and trailing space characters only (not tabs or newlines)."""
    return F.trim(col)


def title_case(col: Column) -> Column:
    """Lower-cases, then upper-cases the first character of every run of letters and digits.

    ``pre-owned`` gives ``Pre-Owned`` and ``LIKE NEW`` gives ``Like New``.  The text is
    cut into alternating runs of letters/digits and other characters, the first
    character of each run is upper-cased and the runs are joined again.
    """
    runs = F.regexp_extract_all(F.lower(col), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))
    )
    return F.when(col.isNotNull(), F.array_join(capitalised, ""))


def word_count(trimmed: Column) -> Column:
    """Pieces left after splitting on runs of white space; an empty text counts 1."""
    return F.size(F.split(trimmed, r"\s+", -1))


def first_aspect_value(aspects: Column, name: str) -> Column:
    """Value of the first aspect named exactly ``name``; null when absent."""
    return F.get(F.filter(aspects, lambda a: a["name"] == F.lit(name)), 0)["value"]


def aspect_map(aspects: Column) -> Column:
    """Name-to-value map; null or empty names skipped, the last duplicate wins."""
    named = F.filter(
        F.coalesce(aspects, F.array().cast(aspects_type())),
        lambda a: a["name"].isNotNull() & (a["name"] != F.lit("")),
    )
    last_of_name = F.filter(
        named,
        lambda a, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda b: b["name"] == a["name"]),
    )
    return F.map_from_entries(
        F.transform(last_of_name, lambda a: F.struct(a["name"].alias("key"), a["value"].alias("value")))
    )


def aspects_type() -> str:
    return "array<struct<name:string,type:string,value:string>>"


def is_boxset(title: Column, rules: P.RiskRules = P.DEFAULT_RULES) -> Column:
    """Title sells several volumes: a volume range, complete/full set, or a volume list."""
    hit = (
        matches(title, P.BOX_RANGE)
        | contains_any(title, rules.set_words)
        | matches(title, P.COMMA_LIST)
    )
    return F.coalesce(hit, F.lit(False))


def is_merchandise(title: Column, rules: P.RiskRules = P.DEFAULT_RULES) -> Column:
    """Title names merchandise (figures, posters, scale models ...)."""
    return contains_any(title, rules.merch_terms)


def aspect_suggests_lot(unit: Column, rules: P.RiskRules = P.DEFAULT_RULES) -> Column:
    """True for a lot unit of sale, false for a single one, else null."""
    return F.when(contains_any(unit, rules.lot_terms), F.lit(True)).when(
        contains_any(unit, rules.single_terms), F.lit(False)
    )


def is_special_edition(title: Column, rules: P.RiskRules = P.DEFAULT_RULES) -> Column:
    return F.coalesce(contains_any(title, rules.special_terms), F.lit(False))


def standalone_side_story(title: Column) -> Column:
    return F.coalesce(matches(title, P.SIDE_STORY) & ~matches(title, P.SIDE_SPAN), F.lit(False))


def boxset_side_story(boxset: Column, description: Column) -> Column:
    hit = ((boxset == F.lit(True)) | matches(description, P.DESC_SPAN)) & matches(description, P.DECIMAL)
    return F.coalesce(hit, F.lit(False))
