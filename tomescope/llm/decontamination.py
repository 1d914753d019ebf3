"""Benchmark items that occur in documents.

Documents and items are compared by 64-bit SimHash fingerprints of word windows.
A bit of a fingerprint is the majority vote of the window's word hashes, taken in
threes: of words, then of triples.  Windows have nine words and start at every
third word of a document and at every word of an item.  Edits that leave an item
similar enough to be reported also leave eleven words in a row untouched, in which
a window of the document starts.

Fingerprints within a Hamming distance of ``RADIUS`` are found by cutting them
into three blocks: one block differs in at most one bit.  All such variants of the
items' blocks are looked up by the documents' blocks.  A candidate is then
verified on the weighted five-word shingles of the item and of the passage in the
document; a shingle weighs as much as it has characters.  Inserted and deleted words
make the passage longer or shorter than the item, so it reaches from the first to the
last of the item's shingles found thereabouts.

Items of fewer than eleven words are found by their exact word sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomescope.llm.expressions import bound, words
from tomescope.sources.tables import new_run_dir

RADIUS = 5
BLOCKS = ((0, 22), (22, 21), (43, 21))
#: Items whose fingerprints are sent to every task at once; about 20 MB.
ITEMS_AT_ONCE = 200
SHINGLE = 5
WINDOW = 9
#: Items of so many words have fingerprints.
FINGERPRINTED = 11


def _majority(values: Column, i: Column, apart: int) -> Column:
    a, b, c = (F.get(values, i + k * apart) for k in range(3))
    return a.bitwiseAND(b).bitwiseOR(b.bitwiseAND(c)).bitwiseOR(a.bitwiseAND(c))


def _votes(values: Column, apart: int, step: int = 1) -> Column:
    """Majorities of three values ``apart`` from each other, at every ``step``-th position."""
    n = F.floor((F.size(values) - 2 * apart - 1) / step).cast("int")
    starts = F.when(n >= 0, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: _majority(values, i * step, apart))


def fingerprints(tokens: Column) -> Column:
    """``at`` and ``print`` of every window that starts at a third word."""
    triples = bound(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: _votes(h, 1, 3))
    nine = bound(triples, lambda t: _votes(t, 1))
    return F.transform(nine, lambda v, i: F.struct((i * 3).alias("at"), v.alias("print")))


def _block(fingerprint: Column, k: int) -> Column:
    begin, bits = BLOCKS[k]
    return F.shiftrightunsigned(fingerprint, begin).bitwiseAND(F.lit((1 << bits) - 1))


def _variants(fingerprint: Column, k: int) -> Column:
    """A block as it is and with each of its bits flipped."""
    flips = F.array(*(F.lit(flip).cast("long") for flip in (0, *(1 << b for b in range(BLOCKS[k][1])))))
    return F.transform(
        flips, lambda f: F.struct(F.lit(k).alias("block"), _block(fingerprint, k).bitwiseXOR(f).alias("value"))
    )


def all_shingles(tokens: Column, size: int = SHINGLE) -> Column:
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(1), F.size(tokens) - size + 1))
    found = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, size), " "))
    return F.coalesce(found, F.array().cast("array<string>"))


def shingles(tokens: Column) -> Column:
    return F.array_distinct(all_shingles(tokens))


def trimmed(near: Column, wanted: Column) -> Column:
    """``start`` and distinct ``shingles`` of the part of ``near`` that begins and ends with ``wanted`` ones."""
    hits = F.filter(F.transform(near, lambda s, i: F.when(F.array_contains(wanted, s), i)), lambda i: i.isNotNull())
    return bound(
        hits,
        lambda h: F.struct(
            F.array_min(h).alias("start"),
            F.array_distinct(F.slice(near, F.array_min(h) + 1, F.array_max(h) - F.array_min(h) + 1)).alias("shingles"),
        ),
    )


def weight(found: Column) -> Column:
    return F.aggregate(found, F.lit(0).cast("long"), lambda total, s: total + F.length(s))


def find_phrases(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents (``doc_id``, ``tokens``) first hold an item's exact words (``item``), for items of few words."""
    found = None
    for (n,) in items.select(F.size("item")).distinct().orderBy(F.size("item")).collect():  # fewer than FINGERPRINTED
        phrases = docs.select("doc_id", F.posexplode(all_shingles(F.col("tokens"), n)).alias("at_word", "phrase"))
        wanted = items.filter(F.size("item") == n).select("item_id", F.array_join("item", " ").alias("phrase"))
        some = phrases.join(wanted, "phrase").groupBy("doc_id", "item_id").agg(F.min("at_word").alias("at_word"))
        found = some if found is None else found.union(some)
    return found


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
) -> DataFrame:
    """One row per item found in a document: ``doc_id``, ``item_id``, ``at_word`` and ``similarity``.

    ``benchmark`` has ``item_id`` and ``text``.  Words are compared in lower case.
    Items of fewer than five words have no shingle and are never found; nothing is
    found in null or empty texts.  Items
    are looked up in groups of ``ITEMS_AT_ONCE``, whatever the size of the
    benchmark, and an item that repeats in a document is reported once, where it
    is most similar.  The result is written to the shared work folder.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "benchmark_items")
    tokens = words(F.lower(F.col(text_col)))
    every = benchmark.select("item_id", words(F.lower("text")).alias("item")).filter(F.size("item") >= SHINGLE)
    items = every.filter(F.size("item") >= FINGERPRINTED)

    starts = F.sequence(F.lit(0), F.size("item") - WINDOW)
    placed = items.select("item_id", F.explode(starts).alias("start"), "item").select(
        "item_id",
        "start",
        F.get(fingerprints(F.slice("item", F.col("start") + 1, WINDOW)), F.lit(0))["print"].alias("item_print"),
    )
    variants = [_variants(F.col("item_print"), k) for k in range(len(BLOCKS))]
    keys = placed.select("*", F.explode(F.concat(*variants)).alias("key")).select(
        "item_id", "start", "item_print", "key.*"
    )
    groups = -(-items.count() // ITEMS_AT_ONCE)
    keys = keys.withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(max(groups, 1))))

    windows = docs.select(F.col(id_col).alias("doc_id"), F.explode(fingerprints(tokens)).alias("w")).select("doc_id", "w.*")
    windows = windows.select(
        "*", F.explode(F.array(*(F.struct(F.lit(k).alias("block"), _block(F.col("print"), k).alias("value")) for k in range(3)))).alias("key")
    ).select("doc_id", "at", "print", "key.*")
    for group in range(max(groups, 1)):
        some = keys.filter(F.col("group") == group).drop("group")
        close = (
            windows.join(F.broadcast(some), ["block", "value"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "item_id", (F.col("at") - F.col("start")).alias("at_word"))
        )
        close.write.mode("append").parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates").distinct().join(items, "item_id")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("__text"))
    # All candidates of a document are read from one row, so a long text is joined once.
    by_doc = candidates.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "at_word", "item")).alias("found"))
    def around(tokens: Column, c: Column) -> Column:
        slack = (F.size(c["item"]) / 20).cast("int") + 2
        begin = F.greatest(c["at_word"] - slack, F.lit(0))
        end = F.greatest(c["at_word"] + F.size(c["item"]) + slack, begin)
        return F.struct(
            c["item_id"].alias("item_id"), begin.alias("begin"), shingles(c["item"]).alias("a"),
            all_shingles(F.slice(tokens, begin + 1, end - begin)).alias("near"),
        )

    places = bound(words(F.lower("__text")), lambda tokens: F.transform("found", lambda c: around(tokens, c)))
    placed = texts.join(by_doc, "doc_id").select("doc_id", F.explode(places).alias("c")).select("doc_id", "c.*")
    # Most candidates share too little with the item, wherever the passage begins and ends.
    likely = placed.filter(weight(F.array_intersect("near", "a")) * 100 >= percent * weight(F.col("a")))
    compared = likely.select("doc_id", "item_id", "begin", "a", trimmed(F.col("near"), F.col("a")).alias("p")).select(
        "doc_id", "item_id", "a", (F.col("begin") + F.col("p.start")).alias("at_word"), F.col("p.shingles").alias("b")
    )
    similarity = weight(F.array_intersect("a", "b")) / weight(F.array_union("a", "b"))
    best = (
        compared.withColumn("similarity", similarity)
        .filter(F.col("similarity") * 100 >= percent)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("at_word")).alias("before"))).alias("m"))
    )
    best = best.select("doc_id", "item_id", (-F.col("m.before")).alias("at_word"), "m.similarity")
    exact = find_phrases(docs.select(F.col(id_col).alias("doc_id"), tokens.alias("tokens")), every.filter(F.size("item") < FINGERPRINTED))
    return best if exact is None else best.union(exact.withColumn("similarity", F.lit(1.0)))
