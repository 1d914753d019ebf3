"""Secret scan with multipart credential linking.

Three kinds of strong findings always count: assignments of long values to
secret-like names, cloud access identifiers, and long hexadecimal runs.  Weaker
candidates (account names, short passwords, service addresses) are common in
harmless text.  They are reported only when they complete a credential: a secret
within reach of an identifier or an endpoint, and the reverse.

Positions come from splitting a text at a pattern: the lengths of the gaps and
of the matches, summed in order, give every start.  The sums and the linking are
window functions over the findings of one document; texts are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


class Kind(NamedTuple):
    """A kind of finding.  Matches whose ``group`` is shorter than ``at_least`` are dropped.

    Every match contains ``hint``, which is much faster to search for.
    """

    name: str
    hint: str
    pattern: str
    group: int
    at_least: int
    part: str
    weak: bool


#: In the order in which findings with one start are listed.
KINDS = (
    Kind("assign", "[:=]", r"((?i:password|passwd|secret|token|api_?key))" + _VALUE, 2, 12, "secret", False),
    Kind("access", "AKIA", r"AKIA[A-Z0-9]+", 0, 18, "identifier", False),
    Kind("hex", "[0-9a-f]{16}", r"[0-9a-f]{16,}", 0, 16, "secret", False),
    Kind(
        "identifier",
        "[:=]",
        r"(?<![A-Za-z_])((?i:user(?:_?name)?|login|account(?:_?name)?|client_?id|(?:access_?)?key_?id))"
        + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""",
        2,
        3,
        "identifier",
        True,
    ),
    Kind(
        "weak_secret",
        "[:=]",
        # Other names than those of assignments, or the same names with a short value.
        r"(?:(?<![A-Za-z_])(?i:pwd|pass|(?:secret|access|private|account|auth)_?key)"
        + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}"""
        + r"|(?i:password|passwd|secret|token|api_?key)"
        + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,11}(?![A-Za-z0-9+/_.=-]))""",
        0,
        1,
        "secret",
        True,
    ),
    Kind("endpoint", "://", r"""[A-Za-z][A-Za-z0-9+.-]*://[^\x00-\x20"'<>]+""", 0, 8, "endpoint", True),
)


MATCHES = "array<struct<rank:int,gap:bigint,length:bigint,long_enough:boolean,number:int>>"


def _matches(text: Column, rank: int, kind: Kind) -> Column:
    """Every match of a kind in order, with the length of the gap before it."""
    pattern = F.lit(kind.pattern)
    found = F.zip_with(
        F.arrays_zip(
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
            F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
        ),
        F.split(text, kind.pattern, -1),
        lambda m, gap: F.struct(
            F.lit(rank).alias("rank"),
            F.length(gap).cast("long").alias("gap"),
            F.length(m["all"]).cast("long").alias("length"),
            (F.length(m["value"]) >= kind.at_least).alias("long_enough"),
        ),
    )
    # The gap after the last match has no match beside it.
    numbered = F.transform(
        F.filter(found, lambda m: m["length"].isNotNull()), lambda m, i: m.withField("number", i)
    )
    return F.when(text.rlike(kind.hint) & text.rlike(kind.pattern), numbered).otherwise(F.array().cast(MATCHES))


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """One row per input row: its id and ``spans``, its findings by start.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``.
    ``reach`` is the greatest distance in code points between the starts of two
    parts of one credential.  Null and empty texts have no spans.  Rows that
    share an id are scanned and returned one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.concat(*(_matches(text, rank, kind) for rank, kind in enumerate(KINDS))).alias("found"),
    )
    found = rows.select("row", "id", F.explode_outer("found").alias("m")).select("row", "id", "m.*").repartition("row")

    so_far = Window.partitionBy("row", "rank").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    placed = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    # Dropped matches keep their row, so that every document stays in the result.
    placed = placed.withColumn("rank", F.when(F.col("long_enough"), F.col("rank")))

    scope = Window.partitionBy("row").orderBy("start").rangeBetween(-reach, reach)

    def in_scope(*parts: str) -> Column:
        ranks = [i for i, k in enumerate(KINDS) if k.part in parts]
        return F.coalesce(F.max(F.col("rank").isin(ranks)).over(scope), F.lit(False))

    def is_one(weak: bool, *parts: str) -> Column:
        return F.col("rank").isin([i for i, k in enumerate(KINDS) if k.weak == weak and k.part in parts])

    linked = placed.withColumns(
        {"near_secret": in_scope("secret"), "near_account": in_scope("identifier", "endpoint")}
    ).withColumn(
        "reported",
        is_one(False, "secret", "identifier")
        | (is_one(True, "identifier", "endpoint") & F.col("near_secret"))
        | (is_one(True, "secret") & F.col("near_account")),
    )
    names = F.array(*(F.lit(k.name) for k in KINDS))
    finding = F.struct("start", "rank", F.get(names, F.col("rank")).alias("kind"), "end")
    return (
        linked.groupBy("row")
        .agg(F.first("id").alias(id_col), F.sort_array(F.collect_list(F.when(F.col("reported"), finding))).alias("spans"))
        .select(id_col, F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))
    )


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, *, reach: int = 200) -> DataFrame:
    """Per document: counts of the strong kinds, a digest of their spans, and all spans as text."""

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find_secrets(docs, reach=reach).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined_spans(of("assign", "access", "hex")), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
