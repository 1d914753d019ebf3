"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; a document's component holds all that links reach.

1. Documents with equal shingle sets form a class, of which one member goes on.
2. Signatures are cut into chunks of six components.  Two signatures that differ
   in fewer than two components per chunk on average have, by the pigeonhole
   principle, a chunk with at most one difference.  Leaving out each component of
   each chunk in turn therefore gives keys of which such a pair shares one.  The
   number of chunks follows from the threshold, so that a pair at the threshold
   shares no key with a probability of at most ``MISSED``.
3. Each document is compared with the closest first document of its buckets.
   This settles most of a large group of copies with one comparison each.
4. Buckets that still hold several components are compared across components:
   small ones pair by pair; large ones are joined into groups, whose texts are
   dealt out in blocks, so that each pair of blocks meets in one task.
5. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomescope.llm.components import connected_components
from tomescope.llm.shingles import MinHash, mix, shingle_set, texts
from tomescope.session import ship_package
from tomescope.sources.tables import new_run_dir, write_table

CHUNK = 6
MISSED = 1e-6
#: Buckets with more documents are joined into groups.
SMALL = 32
#: About so many shingles make a block.
BLOCK = 300_000


def chunks_for(threshold: float) -> int:
    one_or_none = threshold**CHUNK + CHUNK * (1 - threshold) * threshold ** (CHUNK - 1)
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - one_or_none))) if one_or_none < 1 else 1


def greatest_distance(components: int, threshold: float) -> int:
    """Signatures of a pair at the threshold differ in more components with a probability of at most ``MISSED``."""
    tail, at = 1.0, -1
    while tail > MISSED:
        at += 1
        tail -= math.comb(components, at) * (1 - threshold) ** at * threshold ** (components - at)
    return at


def _profiles(shingle_words: int, components: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(components)
        for batch in batches:
            ids, sets, pending = batch.column(0), [], 0
            begin = 0
            for i, text in enumerate(texts(batch.column(1))):
                sets.append(shingle_set(text, shingle_words))
                pending += len(sets[-1])
                if pending > 1 << 17 or i == len(ids) - 1:
                    yield described(ids.slice(begin, len(sets)), sets, minhash)
                    begin, sets, pending = i + 1, [], 0

    def described(ids: pa.Array, sets: list[np.ndarray], minhash: MinHash) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        low, high = np.zeros(len(sets), dtype=np.int64), np.zeros(len(sets), dtype=np.int64)
        signatures = np.zeros((len(sets), components), dtype=np.uint16)
        if (full := np.flatnonzero(sizes)).size:
            filled = [sets[i] for i in full]
            joined, starts = np.concatenate(filled), np.cumsum([0, *map(len, filled[:-1])])
            low[full] = np.add.reduceat(mix(joined), starts).view(np.int64)
            high[full] = np.add.reduceat(mix(~joined), starts).view(np.int64)
            signatures[full] = minhash(filled)
        columns = [ids, sizes, low, high, pa.array([s.tobytes() for s in signatures], pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["doc_id", "n", "low", "high", "signature"])

    return profile


def _signatures(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype=np.uint16).reshape(len(rows), -1)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk and left-out component of each signature."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signatures = _signatures(batch.column(1)).astype(np.uint64)
        ids = batch.column(0)
        for begin in range(0, signatures.shape[1], CHUNK):
            for left_out in range(CHUNK):
                key = np.full(len(ids), begin * CHUNK + left_out, dtype=np.uint64)
                for k in range(CHUNK):
                    if k != left_out:
                        key = mix(key ^ signatures[:, begin + k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids], names=["key", "id"])


def _close(near: int, threshold: float):
    """Keeps pairs whose sizes and signatures allow the threshold."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, n_a, n_b, s_a, s_b = batch.columns
            n_a, n_b = n_a.to_numpy(), n_b.to_numpy()
            apart = (_signatures(s_a) != _signatures(s_b)).sum(axis=1)
            ok = (apart <= near) & (np.minimum(n_a, n_b) >= threshold * np.maximum(n_a, n_b) - 1e-6)
            yield pa.RecordBatch.from_arrays([a, b, pa.array(apart)], names=["a", "b", "apart"]).filter(pa.array(ok))

    return keep


def _groups(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.Table]:
    """Cuts sorted rows into tables that hold whole groups of equal values in ``columns``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not table.num_rows:
            continue
        values = [table.column(c).to_numpy() for c in columns]
        before = np.flatnonzero(np.any([v != v[-1] for v in values], axis=0))
        cut = int(before[-1]) + 1 if len(before) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _across(near: int, threshold: float):
    """Pairs from different components within each small bucket."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "key"):
            key, ids, component, n = (table.column(c).to_numpy() for c in ("key", "id", "component", "n"))
            signatures = _signatures(table.column("signature"))
            first, step = np.arange(len(key)), 1
            while len(first := first[first + step < len(key)]):
                first = first[key[first] == key[first + step]]
                i, j = first, first + step
                ok = (component[i] != component[j]) & (np.minimum(n[i], n[j]) >= threshold * np.maximum(n[i], n[j]) - 1e-6)
                i, j = i[ok], j[ok]
                ok = (signatures[i] != signatures[j]).sum(axis=1) <= near
                a, b = ids[i[ok]], ids[j[ok]]
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])
                step += 1

    return pairs


def _within_blocks(shingle_words: int, percent: int, near: int, components: int):
    """Links between components among the texts of each pair of blocks.

    Once two components are linked they count as one, so there are fewer links
    than documents.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(components)
        for table in _groups(batches, "group", "part"):
            where = np.stack([table.column(c).to_numpy() for c in ("group", "part")])
            cuts = [0, *(np.flatnonzero((where[:, 1:] != where[:, :-1]).any(axis=0)) + 1), table.num_rows]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                found = linked(table.slice(begin, end - begin), minhash)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["a", "b"])

    def linked(table: pa.Table, minhash: MinHash) -> tuple[list[int], list[int]]:
        ids, component = table.column("id").to_numpy(), table.column("component").to_numpy().copy()
        sets = [shingle_set(t, shingle_words) for t in texts(table.column("text"))]
        sizes, signatures = np.array([len(s) for s in sets]), minhash(sets)
        starts = np.cumsum([0, *sizes[:-1]])
        # Shingles as small numbers, so that membership in one set is a table of flags.
        distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        labels, counts = np.unique(component, return_counts=True)
        a, b = [], []
        # Of two documents in different components, at least one is outside the largest.
        for i in np.flatnonzero(component != labels[counts.argmax()]):
            near_i = (component != component[i]) & ((signatures != signatures[i]).sum(axis=1) <= near)
            if not near_i.any():
                continue
            flags = np.zeros(len(distinct), dtype=np.int32)
            flags[numbers[starts[i] : starts[i] + sizes[i]]] = 1
            shared = np.add.reduceat(flags[numbers], starts)
            for j in np.flatnonzero(near_i & (100 * shared >= percent * (sizes + sizes[i] - shared))):
                if component[j] != component[i]:
                    a.append(ids[i])
                    b.append(ids[j])
                    component[component == component[j]] = component[i]
        return a, b

    return links


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """The size of the intersection of two sorted sets."""
    at = np.searchsorted(x, y)
    return int((x[np.minimum(at, len(x) - 1)] == y).sum())


def _confirmed(shingle_words: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(texts(batch.column(2)), texts(batch.column(3)), strict=True):
                x, y = shingle_set(x, shingle_words), shingle_set(y, shingle_words)
                shared = _shared(x, y) if len(x) else 0
                ok.append(100 * shared >= percent * (len(x) + len(y) - shared) and shared > 0)
            yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))

    return confirm


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``percent`` is the least similarity of linked documents.  ``component_id`` is
    the smallest id in the document's component and ``kept`` marks the document
    that has it.  Null, empty and blank texts have no shingles and are linked
    with nothing.  Rows that share an id count as one document with several
    texts; every row is returned.  Other columns of the input are not read.
    """
    spark, threshold = docs.sparkSession, percent / 100
    ship_package(spark)
    folder = new_run_dir(spark, "near_duplicates")
    components = CHUNK * chunks_for(threshold)
    near = greatest_distance(components, threshold)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    profiles = write_table(
        docs.mapInArrow(_profiles(shingle_words, components), "doc_id long, n long, low long, high long, signature binary"),
        f"{folder}/profiles",
    )
    filled = profiles.filter("n > 0")
    classes = filled.groupBy("low", "high").agg(F.min("doc_id").alias("class_id"))
    members = filled.join(classes, ["low", "high"]).select("doc_id", "n", "class_id", "signature")
    members = write_table(members, f"{folder}/members")
    nodes = members.filter("doc_id = class_id").select(F.col("doc_id").alias("id"), "n", "signature")

    keys = nodes.select("id", "signature").mapInArrow(_keys, "key long, id long")
    # The keys that several documents share.
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("size"))
    buckets = write_table(keys.join(shared.filter("first < last"), "key"), f"{folder}/buckets")

    def with_signatures(pairs: DataFrame) -> DataFrame:
        a = nodes.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("signature").alias("s_a"))
        b = nodes.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("signature").alias("s_b"))
        return pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "s_a", "s_b")

    candidates = write_table(
        docs.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), f"{folder}/texts"
    )

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        a = candidates.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        b = candidates.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
        return write_table(both.mapInArrow(_confirmed(shingle_words, percent), "a long, b long"), f"{folder}/{name}")

    to_first = buckets.filter("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    closest = (
        with_signatures(to_first)
        .mapInArrow(_close(near, threshold), "a long, b long, apart long")
        .groupBy("a")
        .agg(F.min(F.struct("apart", "b")).alias("m"))
        .select("a", "m.b")
    )
    settled = connected_components(confirmed(closest, "links-to-first"), f"{folder}/first")

    placed = buckets.join(settled, "id", "left").select("key", "id", "first", "size", F.coalesce("component", "id").alias("component"))
    unsettled = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    unsettled = write_table(placed.join(unsettled.select("key"), "key"), f"{folder}/unsettled")

    small = unsettled.filter(F.col("size") <= SMALL).join(nodes, "id").select("key", "id", "component", "n", "signature")
    pairs = small.repartition("key").sortWithinPartitions("key").mapInArrow(_across(near, threshold), "a long, b long").distinct()
    links = settled.toDF("a", "b").union(confirmed(pairs, "links-in-small"))

    large = unsettled.filter(F.col("size") > SMALL)
    grouped = connected_components(large.select(F.col("id").alias("a"), F.col("first").alias("b")), f"{folder}/groups")
    grouped = grouped.toDF("id", "group").join(nodes.select("id", "n"), "id")
    blocks = grouped.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK).cast("long").alias("blocks"))
    component = large.select("id", "component").distinct()
    dealt = (
        grouped.join(blocks, "group")
        .join(component, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("part", F.greatest("block", "other") * F.col("blocks") + F.least("block", "other"))
        .join(candidates.withColumnRenamed("doc_id", "id"), "id")
        .select("group", "part", "id", "component", "text")
    )
    in_blocks = dealt.repartition("group", "part").sortWithinPartitions("group", "part")
    in_blocks = in_blocks.mapInArrow(_within_blocks(shingle_words, percent, near, components), "a long, b long")
    links = links.union(write_table(in_blocks, f"{folder}/links-in-large"))
    final = connected_components(links, f"{folder}/final").toDF("class_id", "component")

    linked = members.select("doc_id", "n", "class_id").join(final, "class_id", "left")
    empty = profiles.filter("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return (
        linked.select("doc_id", "n", F.coalesce("component", "class_id").alias("component_id"))
        .union(empty)
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.expr("doc_id = component_id").alias("kept"))
    )
