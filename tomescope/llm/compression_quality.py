"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text resembles the kind whose dictionary compresses it better.  The
difference of the two sizes, over the square root of the text's length, is the only
input of the score: logistic regression on further labelled texts turns it into the
probability of a good text.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomescope.llm.shingles import texts
from tomescope.session import ship_package

DICTIONARY_BYTES = 100_000
PIECE_BYTES = 200
LEVEL = 12


def dictionary_of(examples: list[bytes]) -> bytes:
    """Pieces of all examples, as many from a long text as from a short one.

    They start at places spread over the whole text, which its checksum picks.
    """
    each = max(1, DICTIONARY_BYTES // (PIECE_BYTES * max(1, len(examples))))
    pieces = []
    for text in examples:
        pick = random.Random(zlib.crc32(text))
        for _ in range(each):
            at = pick.randrange(max(1, len(text) - PIECE_BYTES + 1))
            pieces.append(text[at : at + PIECE_BYTES])
    return b"\n".join(pieces)[-DICTIONARY_BYTES:]


class CompressionModel:
    def __init__(self, good: bytes, bad: bytes) -> None:
        self.dictionaries = good, bad
        self.intercept, self.slope = 0.0, 0.0

    def differences(self, batch: list[bytes]) -> np.ndarray:
        """How many bytes fewer the good dictionary needs, over the square root of the length."""
        compressors = []
        for content in self.dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))
        sizes = np.array([[len(c.compress(t)) for c in compressors] for t in batch], dtype=float).reshape(-1, 2)
        return (sizes[:, 1] - sizes[:, 0]) / np.sqrt([len(t) + 1 for t in batch])

    def fit(self, batch: list[bytes], labels: np.ndarray, weights: np.ndarray, steps: int = 50) -> None:
        """Weighted logistic regression by Newton's method."""
        x = self.differences(batch)
        spread = x.std() + 1e-9
        x = np.column_stack([np.ones(len(x)), x / spread])
        w = np.zeros(2)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            penalty = np.array([1e-6, 1.0])  # the intercept is free, so that the mean score is the share of good texts
            gradient = x.T @ (weights * (labels - p)) - penalty * w
            step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
            w += step / max(1.0, np.abs(step).max())  # full steps overshoot where the labels are well separated
        self.intercept, self.slope = w[0], w[1] / spread

    def score(self, batch: list[bytes]) -> np.ndarray:
        if self.slope == 0:  # nothing was learned
            return np.full(len(batch), 0.5)
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * self.differences(batch), -30, 30)))


def fit_compression_quality(
    docs: DataFrame, labels: DataFrame, *, per_label: int = 1500, max_bytes: int = 50_000
) -> CompressionModel:
    """Learns from the texts of ``docs(doc_id, text)`` that ``labels(doc_id, label)`` marks 0 or 1.

    Of each label, at most ``per_label`` ids are chosen by hash, and of their texts
    those of at most ``max_bytes``: every third for the dictionaries, the others for
    calibration.  A dictionary holds ``DICTIONARY_BYTES`` of pieces from all over its
    texts.  For calibration, each label weighs as much as its share of all labels.
    The chosen ids are few enough to be sent to every task, so texts are never shuffled.

    Null and empty texts and null labels are not learned from; repeated rows count
    as often as they occur.  Without texts of both labels, every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    some = [labels.filter(F.col("label") == label).orderBy(order, "doc_id").limit(per_label) for label in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]).select("doc_id", "label"))
    usable = docs.filter((F.octet_length("text") <= max_bytes) & (F.octet_length("text") > 0)).join(chosen, "doc_id")
    found = sorted(usable.select(order.alias("at"), "doc_id", "label", "text").collect())
    rows = [[r.text.encode() for r in found if r.label == label] for label in (0, 1)]
    model = CompressionModel(dictionary_of(rows[1][::3]), dictionary_of(rows[0][::3]))
    held = [[t for i, t in enumerate(found) if i % 3] for found in rows]
    if all(held):
        totals = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
        sizes = [len(found) for found in held]
        shares = np.array([totals[label] / sizes[label] for label in (0, 1)]) * sum(sizes) / (totals[0] + totals[1])
        model.fit(held[0] + held[1], np.repeat([0.0, 1.0], sizes), np.repeat(shares, sizes))
    return model


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row.

    Null and empty texts are scored as texts of no length.  Repeated rows get equal
    scores, an empty table gives an empty table, and other columns are not read.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score([t.tobytes() for t in texts(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
