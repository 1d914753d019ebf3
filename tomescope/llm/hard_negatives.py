"""Hard negatives for contrastive training, found with an inverted multi-index.

For an anchor and one of its positives, hard negatives are the rows of other labels
that are nearly as similar to the anchor as the positive is.  Their scores lie in a
window below the positive's score.

Each half of a vector is assigned to the nearest code of a small codebook.  The two
codes name a cell.  A row's score is at most the sum of two half scores: that of the
code, plus the anchor's length times the radius of the rows around the code.  A heap
walks the cells of a block of rows in descending order of this bound, and stops once
the bound shows that no later cell can improve what was found.  So results are exact,
whatever the codebooks; these only decide how soon a search ends.

Every task searches its own rows for a bounded number of anchors at a time and returns
a few rows per anchor, which are then merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomescope.session import ship_package
from tomescope.sources.tables import new_run_dir, write_table

#: Codes per half, and rows on which the codebooks are fitted.  Visiting a cell costs as
#: much as scoring some hundred rows, so cells should not be smaller than that.
CODES, SAMPLE = 6, 4096
#: Anchors sent to every task at once, and rows that a task indexes at once.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 20_000, 1 << 17


def _matrix(column: pa.Array, width: int | None, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; short vectors end in zeros."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
    return out


def _fit_codes(half: np.ndarray, n: int = CODES, rounds: int = 8) -> np.ndarray:
    """Codes by k-means, starting from rows at even steps."""
    codes = half[:: max(1, len(half) // n)][:n].copy()
    for _ in range(rounds):
        near = _nearest(half, codes)
        for k in range(len(codes)):
            if (near == k).any():
                codes[k] = half[near == k].mean(axis=0)
    return codes


def _nearest(half: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes**2).sum(axis=1) - 2 * half @ codes.T).argmin(axis=1)


class MultiIndex:
    """Rows filed by the codes of their two halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]) -> None:
        cut = codebooks[0].shape[1]
        # Components beyond those of the codebooks belong to the second half.
        self.codes = [codebooks[0], np.pad(codebooks[1], ((0, 0), (0, vectors.shape[1] - cut - codebooks[1].shape[1])))]
        self.cut = cut
        halves = vectors[:, :cut], vectors[:, cut:]
        near = [_nearest(h, c) for h, c in zip(halves, self.codes, strict=True)]
        self.radii = []
        for half, codes, code in zip(halves, self.codes, near, strict=True):
            radius = np.full(len(codes), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - codes[code], axis=1))
            self.radii.append(radius)
        cell = near[0] * len(self.codes[1]) + near[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.codes[0]) * len(self.codes[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with rows, in descending order of the highest score that a row in them can have."""
        bounds, order = [], []
        for part, codes, radius in zip((anchor[: self.cut], anchor[self.cut :]), self.codes, self.radii, strict=True):
            length = np.linalg.norm(part)
            bound = np.where(np.isfinite(radius), codes @ part + length * np.maximum(radius, 0), -np.inf)
            best = np.argsort(-bound, kind="stable")[: int(np.isfinite(radius).sum())]
            order.append(best.tolist())
            bounds.append(bound[best].tolist())
        if not order[0] or not order[1]:
            return
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            # Each pair of places is reached by one way only: first along i, then along j.
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            if j + 1 < len(order[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            cell = order[0][i] * len(self.codes[1]) + order[1][j]
            begin, end = self.starts[cell], self.starts[cell + 1]
            if begin < end:
                yield 1e-6 * abs(bound) + 1e-6 - bound, slice(begin, end)  # allows for rounding


class Best:
    """The ``n`` best scores in a window, ties by smaller id."""

    def __init__(self, n: int, low: float, high: float) -> None:
        self.n, self.low, self.high = n, low, high
        self.rows: list[tuple[float, int]] = []

    def wants(self, bound: float) -> bool:
        return bound >= (self.low if len(self.rows) < self.n else -self.rows[-1][0])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Rows of one cell; their ids ascend."""
        fits = np.flatnonzero((scores <= self.high) & (scores >= self.low))
        best = fits[np.argsort(-scores[fits], kind="stable")[: self.n]]
        if len(best):
            self.rows = sorted(self.rows + list(zip((-scores[best]).tolist(), ids[best].tolist(), strict=True)))[: self.n]


def _search(
    rows: DataFrame, codebooks: list[np.ndarray], anchors: list, n: int, same: bool, scale: int
) -> DataFrame:
    """For each anchor, given as (id, label, vector, [(key, low, high)]), and each of its windows, the ``n`` best rows of each task.

    Rows have the anchor's label if ``same``, else another.
    """
    sent = rows.sparkSession.sparkContext.broadcast((codebooks, anchors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, anchors = sent.value
        found = [[Best(n, low, high) for _, low, high in windows] for *_, windows in anchors]

        def look(batches: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(batches).combine_chunks()
            ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
            width = max([sum(c.shape[1] for c in codebooks), *(len(v) for _, _, v, _ in anchors)])
            vectors = _matrix(table.column("vector").combine_chunks(), width, scale)
            index = MultiIndex(ids, labels, vectors, codebooks)
            for (own, label, vector, _), best in zip(anchors, found, strict=True):
                vector = np.pad(vector, (0, vectors.shape[1] - len(vector)))
                for bound, cell in index.visit(vector):
                    open_windows = [b for b in best if b.wants(bound)]
                    if not open_windows:
                        break
                    fits = (index.labels[cell] == label) == same
                    if same:
                        fits &= index.ids[cell] != own
                    scores, members = index.vectors[cell][fits] @ vector, index.ids[cell][fits]
                    for b in open_windows:
                        b.add(scores, members)

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= ROWS_AT_ONCE:
                look(waiting)
                waiting, size = [], 0
        if size:
            look(waiting)
        out = [
            (anchor[0], key, row_id, int(-score))
            for anchor, best in zip(anchors, found, strict=True)
            for (key, _, _), b in zip(anchor[3], best, strict=True)
            for score, row_id in b.rows
        ]
        if out:
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "key", "found_id", "score"])

    return rows.mapInArrow(search, "anchor_id long, key long, found_id long, score long")


def _ranked(found: DataFrame, n: int) -> DataFrame:
    """The best ``n`` per anchor and key of what all tasks found."""
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The best ``negatives`` rows of other labels for every anchor and each of its ``positives``.

    ``is_anchor`` tells from the id column which rows are anchors.  Vectors are
    compared by the inner product of ``floor(scale * x)``.  An anchor's positives are
    the best other rows of its label; a negative scores between ``percent[0]`` and
    ``percent[1]`` percent of the positive.  Ties go to the smaller id.  Returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id or label, a null vector or a component that is null or not
    finite take no part.  Shorter vectors count as if they ended in zeros.  Of rows that
    share an id, the one with the smallest label and vector takes part.  Without anchors, positives or negatives there are no rows.  Scores
    are exact as long as they stay below 2**53.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    )
    folder = new_run_dir(spark, "hard_negatives")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = write_table(rows, f"{folder}/vectors")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not len(sample):
        return spark.createDataFrame([], schema)
    fitted = _matrix(sample.column(0).combine_chunks(), None, scale)
    cut = fitted.shape[1] // 2
    codebooks = [_fit_codes(fitted[:, :cut]), _fit_codes(fitted[:, cut:])]

    chosen = rows.filter(is_anchor(F.col("id")))
    blocks = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))
    for k in range(blocks):
        block = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow().combine_chunks()
        table = list(zip(
            block.column("id").to_pylist(), block.column("label").to_pylist(),
            _matrix(block.column("vector").combine_chunks(), fitted.shape[1], scale) if len(block) else [], strict=True,
        ))
        anywhere = [(0, -np.inf, np.inf)]
        near = _search(rows, codebooks, [(*a, anywhere) for a in table], positives, True, scale)
        pairs = _ranked(near, positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
        pairs = write_table(pairs, f"{folder}/positives-{k}")
        # A few rows per anchor of this block.
        windows: dict[int, list] = {}
        for r in pairs.collect():
            low, high = percent[0] * r["positive_score"] / 100, percent[1] * r["positive_score"] / 100
            windows.setdefault(r["anchor_id"], []).append((r["positive_id"], low, high))
        searched = [(*a, windows[a[0]]) for a in table if a[0] in windows]
        far = _ranked(_search(rows, codebooks, searched, negatives, False, scale), negatives)
        far.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
                   F.col("score").alias("negative_score")).join(pairs, ["anchor_id", "positive_id"]).select(
            *(c.split()[0] for c in schema.split(", "))
        ).write.mode("append").parquet(f"{folder}/found")
    return spark.read.schema(schema).parquet(f"{folder}/found")
