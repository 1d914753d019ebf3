"""Packing tokenised examples into training sequences.

An example demands tokens, one segment and loss-bearing tokens; a sequence has a
limit for each.  A sequence is filled with the example whose demand has the
greatest dot product with what is left of the limits.  When nothing fits any
more, the rest of the sequence is filled with a piece cut from the largest
example, so hardly any padding is needed.

Each task packs the rows it reads, keeping only a bounded pool of examples.
Nothing is shuffled, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomescope.llm.shingles import texts
from tomescope.session import ship_package

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"
#: Tokens of waiting examples from which a task chooses.
POOL_TOKENS = 1 << 20
#: Words whose ids a task remembers at once, and how many of them it never forgets.
KNOWN_WORDS, LASTING_WORDS = 400_000, 150_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: bytes that are no
    visible Latin-1 characters are written as letters from U+0100 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: chr(b) for b in range(256)} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins words across white space.

    Each distinct word is encoded once and then looked up.  When too many are known,
    the first ones stay, which include the frequent ones, and the others are forgotten.
    Words of Latin letters, which make up most new words, go straight to the tokenizer's
    merge rules; the tokenizer's normalisation only lower-cases them.
    """

    LETTERS = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F]+)([.,]?)")

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.visible = byte_letters()
        self.new: list[bytes] = []
        self.numbers: dict[bytes, int] = {}
        self.starts, self.ids = np.zeros(1, dtype=np.int64), np.empty(0, dtype=np.uint32)
        self.forget()

    def forget(self) -> None:
        """Keeps only the first words."""
        new = self.new

        class Numbers(dict):
            def __missing__(self, word: bytes) -> int:
                new.append(word)
                self[word] = number = len(self)
                return number

        self.numbers = Numbers(islice(self.numbers.items(), LASTING_WORDS))  # in the order of their numbers
        self.stems: dict[str, bytes] = {}
        self.starts = self.starts[: len(self.numbers) + 1].copy()
        self.ids = self.ids[: self.starts[-1]].copy()

    def encode_word(self, word: str) -> bytes:
        """The ids of a word as 32-bit integers; many words are remembered, and lists would take several times the memory."""
        if not (m := self.LETTERS.fullmatch(word)):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        stem, mark = m[1].lower(), m[2]
        if (ids := self.stems.get(stem)) is None:
            letters = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.visible)
            ids = self.stems[stem] = array("I", [t.id for t in self.merges.tokenize(letters)]).tobytes()
        if not mark:
            return ids
        if mark not in self.stems:
            self.stems[mark] = array("I", [t.id for t in self.merges.tokenize(mark)]).tobytes()
        return ids + self.stems[mark]

    def learn(self) -> None:
        found = [self.encode_word(w.decode()) for w in self.new]
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum([len(ids) // 4 for ids in found])))
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(found), dtype=np.uint32)))
        self.new.clear()

    def __call__(self, batch: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        words = [text.split() for text in batch]
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        if self.new:
            self.learn()
        begin = self.starts[numbers]
        lengths = self.starts[numbers + 1] - begin
        after = np.cumsum(lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(begin - after + lengths, lengths)]
        ends = np.concatenate(([0], after))[np.cumsum([len(w) for w in words])]
        return np.split(ids, ends[:-1])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which remembers words from task to task."""
    return WordTokenizer(path)


@dataclass
class Example:
    doc_id: int | None
    ids: np.ndarray
    prompt: int  # leading ids that bear no loss
    start: int = 0  # ids before this one are packed

    def demand(self, length: int | None = None) -> tuple[int, int, int]:
        end = len(self.ids) if length is None else self.start + length
        return end - self.start, 1, max(0, end - max(self.start, self.prompt))


@dataclass
class Packer:
    """Turns a stream of examples into pieces placed in sequences."""

    limits: tuple[int, int, int]
    min_piece: int
    first_sequence: int
    pool: list[Example] = field(default_factory=list)
    waiting: int = 0
    made: int = 0

    def add(self, example: Example) -> Iterator[tuple]:
        self.pool.append(example)
        self.waiting += len(example.ids)
        if self.waiting > POOL_TOKENS:
            yield from self.pack(POOL_TOKENS // 2)

    def pack(self, leave: int) -> Iterator[tuple]:
        limits = np.array(self.limits, dtype=np.float64)
        pool, self.pool = self.pool, []
        demands = np.array([e.demand() for e in pool], dtype=np.int64).reshape(-1, 3)
        while self.waiting > leave:
            left, offset = np.array(self.limits, dtype=np.int64), 0
            if self.waiting < left[0]:  # the last sequence: a power of two needs no padding
                left[0] = 1 << (self.waiting.bit_length() - 1)
            while left[0] and left[1] and self.waiting:
                fits = (demands <= left).all(axis=1) & (demands[:, 0] > 0)
                if fits.any():
                    i = int(np.where(fits, (demands / limits) @ (left / limits), -1.0).argmax())
                    length = int(demands[i, 0])
                else:
                    i = int(demands[:, 0].argmax())
                    length = self.cut(pool[i], left)
                    if length < min(self.min_piece, left[0]) and offset:
                        break
                    length = max(length, 1)
                piece = pool[i]
                yield self.place(piece, length, offset)
                left -= piece.demand(length)
                piece.start += length
                offset += length
                self.waiting -= length
                demands[i] = piece.demand() if piece.start < len(piece.ids) else 0
            self.made += 1
        self.pool = [e for e in pool if e.start < len(e.ids)]

    @staticmethod
    def cut(example: Example, left: np.ndarray) -> int:
        """The longest piece from the front of an example that the limits allow."""
        free = max(0, example.prompt - example.start)
        return int(min(left[0], free + left[2], len(example.ids) - example.start))

    def place(self, e: Example, length: int, offset: int) -> tuple:
        crc = zlib.crc32(e.ids[e.start : e.start + length].astype("<u4").tobytes())
        return e.doc_id, e.start, length, crc, len(e.ids), self.first_sequence + self.made, offset, e.demand(length)[2]


def pack_examples(
    docs: DataFrame,
    *,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_id: int = 1,
    max_tokens: int = 2048,
    max_segments: int = 128,
    max_loss_tokens: int | None = None,
    min_piece: int = 16,
) -> DataFrame:
    """Packs every row into sequences and returns one row per piece.

    An example is the ids of its prompt, if there is a ``prompt_col``, of its
    text, and ``end_id``.  Prompt ids bear no loss.  A piece is ``length`` ids
    from ``start`` on, at ``offset`` in the sequence ``sequence_id``;
    ``doc_tokens`` is the length of the whole example and ``ids_crc32`` the
    checksum of the piece's ids as little-endian 32-bit integers.  The last
    sequences of a task have lengths that are powers of two.

    Null and empty texts are examples of ``end_id`` alone.  Repeated rows are
    packed one by one.  ``tokenizer`` is the path of a word-level tokenizer file;
    by default the one in the folder that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer = Packer(limits, min_piece, TaskContext.get().partitionId() << 33)

        def rows(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            if found := list(pieces):
                columns = list(zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            parts = [[t.tobytes() for t in texts(c)] for c in batch.columns[1:]]
            for begin in range(0, len(ids), 512):
                coded = [encode(p[begin : begin + 512]) for p in parts]
                for doc_id, *own in zip(ids[begin : begin + 512], *coded, strict=True):
                    example = Example(doc_id, np.append(np.concatenate(own), np.uint32(end_id)), sum(map(len, own[:-1])))
                    yield from rows(packer.add(example))
        yield from rows(packer.pack(0))

    names = ["doc_id", *(c.split()[0] for c in PIECE.split(", "))]
    columns = [F.col(id_col).cast("long").alias("doc_id"), *(F.col(c) for c in (prompt_col, text_col) if c)]
    return docs.select(*columns).mapInArrow(pack, f"doc_id long, {PIECE}")
