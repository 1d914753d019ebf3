"""Removal of passages that repeat across documents.

A passage is a run of at least ``PASSAGE`` words; white space and line breaks
between the words do not matter, so a passage is found however its lines are wrapped.

A rolling hash over ``CHUNK`` words chooses chunks by their content: of all chunks in
a passage's length, the one with the smallest hash.  Text before or after a passage
does not shift them, so equal passages hold equal chunks.  Only hashes and places of
chunks are compared across documents.  Where a chunk repeats, the text around it is
fetched from the first document that has it, compared word by word, and removed from
its first to its last equal word.

Of equal passages, the one in the document with the smallest id stays.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.llm.expressions import WHITE_SPACE, bound
from tomescope.sources.tables import new_run_dir, write_table

#: Words in the shortest passage, and in a chunk.
PASSAGE = 19
CHUNK = 8
#: An equal passage goes on for fewer words than this before its first chunk and after its last.
MARGIN = PASSAGE - CHUNK + 1
#: Bits for a chunk's place in its text.
PLACE_BITS = 30
#: Words in the shingles by which whole documents are compared.
SHINGLE = 5


def _words(text: Column) -> Column:
    """The words of a text; a blank text has none."""
    # Splitting at one character takes half the time of splitting at a pattern.
    rare = r"[\t\x0B-\r]"
    spaced = F.when(text.rlike(rare), F.regexp_replace(text, rare, " ")).otherwise(text)
    return F.array_remove(F.split(F.replace(spaced, F.lit("\n"), F.lit(" ")), " "), "")


def _with_next(values: Column, apart: tuple[int, ...], join: Callable[..., Column]) -> Column:
    """``join`` of each value's place, the value and those so many places on, which are null after the last."""
    return bound(
        values, lambda values: F.transform(values, lambda v, i: join(i, v, *(F.get(values, i + a) for a in apart)))
    )


def _without_last(values: Column, n: int) -> Column:
    return bound(values, lambda values: F.slice(values, 1, F.greatest(F.size(values) - n, F.lit(0))))


def chunks(text: Column) -> Column:
    """The chunks of a text: the ``hash`` of their words, and ``at``, the number of words before them."""

    def chosen(hashes: Column) -> Column:
        pairs = _with_next(hashes, (1,), lambda i, *two: F.xxhash64(*two))
        # The place in the low bits tells which chunk of a window had the smallest hash.
        placed = _with_next(pairs, (2, 4, 6), lambda i, *four: F.shiftleft(F.xxhash64(*four), PLACE_BITS).bitwiseOR(i.cast("long")))
        least_of_3 = _with_next(placed, (1, 2), lambda i, *three: F.least(*three))
        least_of_12 = _with_next(least_of_3, (3, 6, 9), lambda i, *four: F.least(*four))
        # Windows that go on after the last word are left out here, once for all steps.
        chosen = F.array_distinct(_without_last(least_of_12, PASSAGE - 1))
        places = F.transform(chosen, lambda p: p.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int"))
        return F.transform(
            places,
            lambda at: F.struct(F.xxhash64(*(F.get(hashes, at + i) for i in range(CHUNK))).alias("hash"), at.alias("at")),
        )

    return bound(F.transform(_words(text), lambda w: F.xxhash64(w)), chosen)


def _shingles(text: Column) -> Column:
    """Hashes of the distinct shingles of a text, with A-Z lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    hashes = F.transform(_words(lower), lambda w: F.xxhash64(w))
    runs = _with_next(hashes, tuple(range(1, SHINGLE)), lambda i, *run: F.xxhash64(*run))
    return F.array_distinct(_without_last(runs, SHINGLE - 1))


def _near_copies(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ids in ``pairs`` (``later``, ``first``) of documents that share at least ``percent`` of their shingles."""
    later = docs.select(F.col("id").alias("later"), F.col("text").alias("text_a"))
    first = docs.select(F.col("id").alias("first"), F.col("text").alias("text_b"))

    def alike(sets: Column) -> Column:
        a, b = sets["a"], sets["b"]
        return bound(
            F.size(F.array_intersect(a, b)), lambda n: (n > 0) & (100 * n >= percent * (F.size(a) + F.size(b) - n))
        )

    near = bound(F.struct(_shingles(F.col("text_a")).alias("a"), _shingles(F.col("text_b")).alias("b")), alike)
    found = pairs.select("later", "first").join(first, "first").join(later, "later").filter(near)
    return found.select(F.explode(F.array("later", "first")).alias("id")).distinct()


def _ranges(found: Column) -> Column:
    """Joins sorted chunks (``shift``, ``at``) that lie close together at the same shift into ranges of words."""

    def joined(c: Column) -> Column:
        opens = F.filter(
            F.sequence(F.lit(0), F.size(c)),
            lambda i: (i == 0)
            | (i == F.size(c))
            | (F.get(c, i)["shift"] != F.get(c, i - 1)["shift"])
            | (F.get(c, i)["at"] - F.get(c, i - 1)["at"] > PASSAGE),
        )
        return bound(
            opens,
            lambda o: F.transform(
                F.slice(o, 1, F.size(o) - 1),
                lambda i, k: F.struct(
                    F.get(c, i)["shift"].alias("shift"),
                    F.greatest(F.get(c, i)["at"] - MARGIN, F.get(c, i)["shift"], F.lit(0)).alias("at"),
                    (F.get(c, F.get(o, k + 1) - 1)["at"] + CHUNK + MARGIN).alias("end"),
                ),
            ),
        )

    return bound(found, joined)


def _equal_places(own: Column, passage: Column) -> Column:
    """The places of words that are in an equal run of at least ``PASSAGE`` words."""
    at = passage["at"]

    def places(other: Column) -> Column:
        n = F.size(other)
        breaks = F.filter(
            F.sequence(F.lit(-1), n), lambda i: (i == -1) | (i == n) | ~F.get(own, at + i).eqNullSafe(F.get(other, i))
        )
        return bound(
            breaks,
            lambda b: F.flatten(
                F.transform(
                    F.slice(b, 1, F.size(b) - 1),
                    lambda i, k: F.when(
                        F.get(b, k + 1) - i > PASSAGE, F.sequence(at + i + 1, at + F.get(b, k + 1) - 1)
                    ).otherwise(F.array().cast("array<int>")),
                )
            ),
        )

    return bound(F.split(passage["words"], " "), places)


def _without(text: Column, passages: Column) -> Column:
    """The text without the words that equal those of the passages."""
    pieces = F.regexp_extract_all(text, F.lit(r"\S+\s*"), F.lit(0))
    gone = bound(_words(text), lambda own: F.flatten(F.transform(passages, lambda p: _equal_places(own, p))))
    kept = bound(
        pieces,
        lambda p: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(p) - 1), gone), lambda i: F.get(p, i)), ""
        ),
    )
    return F.concat(F.regexp_extract(text, f"^[{WHITE_SPACE}]*", 0), kept)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each table as soon as the table is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _repeated_passages(docs: DataFrame, near_copies: int | None) -> DataFrame:
    """For documents (``id``, ``text``), the passages of earlier ones to compare them with: ``id``, ``passages``.

    Documents that share ``near_copies`` percent of their shingles with another one are left out."""
    folder = new_run_dir(docs.sparkSession, "repeated_passages")
    found = docs.filter("id is not null").select("id", F.inline(chunks(F.col("text"))))
    found = write_table(found, f"{folder}/chunks")
    by_hash = found.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = write_table(by_hash.filter("first < last").select("hash", "first"), f"{folder}/shared")
    found = write_table(found.join(shared, "hash"), f"{folder}/found")
    # Written, so that Spark can split the join where one chunk has very many rows.
    origin = write_table(found.filter("id = first").groupBy("hash").agg(F.min("at").alias("origin")), f"{folder}/origin")
    pairs = (
        found.filter("id > first")
        .join(origin, "hash")
        .groupBy("id", "first")
        .agg(F.sort_array(F.collect_set(F.struct((F.col("at") - F.col("origin")).alias("shift"), "at"))).alias("chunks"))
        .select(F.col("id").alias("later"), "first", _ranges(F.col("chunks")).alias("ranges"))
    )
    pairs = write_table(pairs, f"{folder}/pairs")
    passages = bound(
        _words(F.col("text")),
        lambda w: F.transform(
            "ranges",
            lambda r: F.struct(r["at"].alias("at"), F.array_join(F.slice(w, r["at"] - r["shift"] + 1, r["end"] - r["at"]), " ").alias("words")),
        ),
    )
    if near_copies is not None:
        whole = write_table(_near_copies(docs, pairs, near_copies), f"{folder}/near_copies")
        pairs = pairs.join(whole.toDF("later"), "later", "left_anti")
    fetched = pairs.join(docs, F.col("first") == F.col("id")).select(F.col("later").alias("id"), passages.alias("passages"))
    return write_table(fetched.groupBy("id").agg(F.flatten(F.collect_list("passages")).alias("passages")), f"{folder}/passages")


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    near_copies: int | None = None,
) -> DataFrame:
    """The documents without passages that a document with a smaller id also has.

    The text column is replaced and ``removed_chars`` (long) added; other columns
    stay.  With ``near_copies``, documents stay as they are if they share at least so
    many percent of their five-word shingles with another document.  Each is compared
    with the first documents that have its chunks, and they with it.

    A null text stays null, and a document without an id stays as it is.  Rows that
    share an id count as one document, and repetition within a document is left alone.
    A passage is compared with the first document that has its chunk of words, so it
    can stay if that document has the chunk in another context.
    """
    text, doc_id = F.col(text_col), F.col(id_col)
    with _shuffles_freed(docs.sparkSession):
        passages = _repeated_passages(docs.select(doc_id.alias("id"), text.alias("text")), near_copies)
    joined = docs.join(passages.toDF("__id", "__passages"), doc_id == F.col("__id"), "left")
    kept = F.when(F.col("__passages").isNotNull(), _without(text, F.col("__passages"))).otherwise(text)
    joined = joined.withColumn("__kept", kept)
    removed = F.coalesce(F.length(text) - F.length("__kept"), F.lit(0)).cast("long")
    return joined.withColumn("removed_chars", removed).withColumn(text_col, F.col("__kept")).drop("__id", "__passages", "__kept")
