"""Token ids on disk, each document in a compressed frame of its own.

Short texts hardly compress alone.  They share a zstandard dictionary, trained on the
serialised ids of a sample, so one document can be read without its neighbours.

A store is a folder:

* ``shards/``: binary files.  A file starts with ``MAGIC``, the width of an id in
  bytes and the SHA-256 of the dictionary, followed by frames.  A frame holds the
  little-endian ids of one document.
* ``index``: one row per document, with the file, place and size of its frame.
* ``manifest``: one row per file, with the number of ids in all files before it.
* ``dictionary``: the dictionary and its SHA-256.

Documents are in ascending order of their ids.  Files are written by tasks under new
names and count only through the index, which Spark commits; what a lost or repeated
task leaves behind is never read.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.llm.packing import word_tokenizer
from tomescope.llm.shingles import texts
from tomescope.session import ship_package
from tomescope.sources.tables import new_run_dir, write_table

MAGIC = b"TOKENIDS"
LEVEL = 3
#: The dictionary is trained on so many documents of at most so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2_000, 8_000
DICTIONARY_BYTES = 1 << 16
#: Bytes of ids that are handed to Spark at once.
BATCH_BYTES = 8 << 20


class WrongDictionary(RuntimeError):
    """A shard was written with another dictionary than the store has."""


def _dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


def _train(samples: list[bytes]) -> bytes:
    """A dictionary for the samples; the samples themselves where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _encoded(docs: DataFrame, tokenizer: str | None, end_id: int, dictionary: bytes | None) -> DataFrame:
    """``n_tokens`` and ``frame`` of each row: its serialised ids, compressed if there is a dictionary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        codes = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        kind = f"<u{id_width(codes.tokenizer.get_vocab_size())}"
        if dictionary is not None:
            compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary)).compress
        else:
            compress = bytes
        end = np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            for begin in range(0, len(batch), 512):
                some = batch.slice(begin, 512)
                ids = codes([t.tobytes() for t in texts(some.column(1))])
                frames = [compress(i.astype(kind).tobytes() + end) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([len(i) + 1 for i in ids], pa.int64()), pa.array(frames, pa.binary())],
                    names=["doc_id", "n_tokens", "frame"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {id_type}, n_tokens long, frame binary")


def id_width(vocabulary: int) -> int:
    return 2 if vocabulary <= 1 << 16 else 4


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """One row per document: ``doc_id``, ``n_tokens``, ``start`` (ids of all documents before it) and its frame."""
        shards = self.spark.read.parquet(f"{self.path}/manifest").select("shard", "first")
        rows = self.spark.read.parquet(f"{self.path}/index").join(F.broadcast(shards), "shard")  # a row per file
        return rows.select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "shard", "at", "size")

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """``doc_id``, ``start``, ``n_tokens`` and ``tokens`` of all documents, or of those in the only column of ``ids``.

        ``tokens`` are the document's ids as little-endian 32-bit integers, read from
        the files.  Only the frames of the wanted documents are read.
        """
        rows, path = self.index(), f"{self.path}/shards"
        if ids is not None:
            rows = rows.join(ids.toDF("doc_id").distinct(), "doc_id", "left_semi")
        saved = self.spark.read.parquet(f"{self.path}/dictionary").first()
        dictionary, digest = bytes(saved["data"]), bytes.fromhex(saved["sha256"])

        def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import zstandard
            from pyarrow import fs

            system, root = fs.FileSystem.from_uri(path)
            decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
            shard, file, kind = None, None, ""
            for batch in batches:
                begin, size, tokens = 0, 0, []
                for k, (name, at, length) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("shard", "at", "size")), strict=True)):
                    if name != shard:
                        shard, file = name, system.open_input_file(f"{root}/{name}")
                        head = file.read_at(len(MAGIC) + 1 + len(digest), 0)
                        if head[len(MAGIC) + 1 :] != digest:
                            raise WrongDictionary(f"{path}/{name} needs another dictionary")
                        kind = f"<u{head[len(MAGIC)]}"
                    data = decompress(file.read_at(length, at))
                    tokens.append(np.frombuffer(data, dtype=kind).astype("<u4").tobytes())
                    size += len(tokens[-1])
                    if size > BATCH_BYTES or k == len(batch) - 1:
                        some = batch.slice(begin, k + 1 - begin)
                        yield pa.RecordBatch.from_arrays([*some.columns[:3], pa.array(tokens, pa.binary())], names=names)
                        begin, size, tokens = k + 1, 0, []

        names = ["doc_id", "start", "n_tokens", "tokens"]
        id_type = rows.schema["doc_id"].dataType.simpleString()
        return rows.mapInArrow(load, f"doc_id {id_type}, start long, n_tokens long, tokens binary")


def write_token_store(
    docs: DataFrame,
    path: str,
    *,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
) -> TokenStore:
    """Encodes every row and writes the ids, each followed by ``end_id``, as a new store.

    Null and empty texts are stored as ``end_id`` alone, rows that share an id one by
    one and next to each other, null ids first.  Other columns are not stored.  An
    empty table gives a store without documents.  ``tokenizer`` is the path of a
    word-level tokenizer file; by default the one in the folder that TOKENIZER_DIR
    names.  The path must lie in a folder that all executors share.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    short = docs.filter(F.length("text").between(1, SAMPLE_CHARACTERS))
    sample = short.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    dictionary = _train([bytes(r["frame"]) for r in _encoded(sample, tokenizer, end_id, None).select("frame").collect()])
    digest = hashlib.sha256(dictionary).digest()
    saved = spark.createDataFrame([(bytearray(dictionary), digest.hex())], "data binary, sha256 string")
    saved.coalesce(1).write.parquet(f"{path}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from tokenizers import Tokenizer

        first = next(batches, None)
        if first is None:
            return
        system, root = fs.FileSystem.from_uri(f"{path}/shards")
        system.create_dir(root)
        name, number = f"{uuid.uuid4().hex}.ids", TaskContext.get().partitionId()
        file_name = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        head = MAGIC + bytes([id_width(Tokenizer.from_file(file_name).get_vocab_size())]) + digest
        at, before = len(head), 0
        with system.open_output_stream(f"{root}/{name}") as file:
            file.write(head)
            while first is not None:
                frames = first.column(2).to_pylist()
                file.write(b"".join(frames))
                sizes = np.array([len(f) for f in frames], dtype=np.int64)
                lengths = first.column(1).to_numpy()
                ends, ids = at + np.cumsum(sizes), before + np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [first.column(0), first.column(1), pa.array([name] * len(first)), pa.array([number] * len(first), pa.int64()),
                     pa.array(ends - sizes), pa.array(sizes), pa.array(ids - lengths)],
                    names=["doc_id", "n_tokens", "shard", "number", "at", "size", "before"],
                )
                if len(first):
                    at, before = int(ends[-1]), int(ids[-1])
                first = next(batches, None)

    # Frames are small, so they are sorted and not the texts.
    frames = write_table(_encoded(docs, tokenizer, end_id, dictionary), f"{new_run_dir(spark, 'token_frames')}/frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    index = write_table(
        ordered.mapInArrow(write, f"doc_id {id_type}, n_tokens long, shard string, number long, at long, size long, before long"),
        f"{path}/index",
    )
    shards = index.groupBy("number", "shard").agg(F.sum("n_tokens").alias("n_tokens")).orderBy("number").collect()
    firsts = np.cumsum([0, *(s["n_tokens"] for s in shards)]).tolist()
    rows = [(s["shard"], s["number"], s["n_tokens"], first) for s, first in zip(shards, firsts, strict=False)]
    manifest = spark.createDataFrame(rows, "shard string, number long, n_tokens long, first long")
    manifest.coalesce(1).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)
