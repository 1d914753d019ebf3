"""Alignment of the token ids that two tokenizers give the same text.

Both id lists cover the same bytes.  Where tokens of both end at the same byte, the
lists can be cut: the running ends of each list index its tokens, and the ends that
both indexes have are the cuts.  Between two cuts lies a group; a token of one side
is linked to every token of the other side whose bytes it shares.

Neither tokenizer joins a word to a blank that follows it, so a text is aligned word
by word and each worker aligns a distinct word once.  If a model does have a piece that
reaches into the next word, texts are aligned whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomescope.llm.packing import byte_letters
from tomescope.session import ship_package
from tomescope.sources.tables import new_run_dir, write_table

#: Linked id pairs sent to every task at once, 24 bytes each.
PAIRS_AT_ONCE = 4_000_000
#: What a worker remembers: distinct words, and their characters.
KNOWN_WORDS, KNOWN_CHARACTERS = 400_000, 10_000_000
#: Characters of text that a worker takes at once.
TEXT_AT_ONCE = 1_000_000

#: White space of Unicode, for use in a character class.
_BLANKS = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_NO_PLAIN_SPLIT = re.compile(rf"^ |[{_BLANKS}] | \Z")
_WORD_END = re.compile(rf"(?<=[^{_BLANKS}]) (?!\Z)")


class ByteLevelTokenizer:
    """A byte-level tokenizer file; a text is encoded with a blank before it."""

    #: How byte-level tokenizers split a text into words.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    #: The fast encoder recurses over white space, so longer words go to the file's own.
    FAST = 10_000

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(byte_of[c] for c in token): number for token, number in self.whole.get_vocab(False).items()}
        special = {t.content: number for number, t in self.whole.get_added_tokens_decoder().items()}
        ranks = {token: number for token, number in ranks.items() if number not in special.values()}
        self.fast = Encoding("words", pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token

    def __call__(self, texts: list[str]) -> list[list[int]]:
        fast, whole = self.fast.encode_ordinary, self.whole.encode
        return [fast(" " + t) if len(t) < self.FAST else whole(" " + t, add_special_tokens=False).ids for t in texts]


class PieceTokenizer:
    """A sentence-piece model, which itself puts a blank before a text."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [
            bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before every byte at which tokens of both end."""
    at_a = {end: i for i, end in enumerate(ends_a.tolist(), 1)}
    at_b = {end: i for i, end in enumerate(ends_b.tolist(), 1)}
    common = sorted(at_a.keys() & at_b.keys())
    return tuple(np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))


class Aligner:
    """Alignments of words, each worked out once and then looked up by number."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.a, self.b = ByteLevelTokenizer(a_path), PieceTokenizer(b_path)
        # Byte-level tokenizers split texts into words first.
        self.splits = not any(_WORD_END.search(t.decode(errors="replace") + ".") for t in self.b.tokens)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in (self.a, self.b)]
        self.ids = max(map(len, self.lengths))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]
        self.forget()

    def forget(self) -> None:
        new: list[str] = []

        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                new.append(word)
                self[word] = number = len(self)
                return number

        self.new, self.numbers, self.characters = new, Numbers(), 0
        self.figures = np.zeros((0, 5), dtype=np.int64)  # ids of A and B, groups, links, whether bytes differ
        self.groups: list[str] = []
        self.pairs = np.zeros(0, dtype=np.int64)  # of all words, one after the other

    def full(self) -> bool:
        return len(self.numbers) > KNOWN_WORDS or self.characters > KNOWN_CHARACTERS

    def words(self, text: str) -> list[str]:
        """The text cut at blanks that follow a word; the blank itself is left out."""
        if not self.splits:
            return [text]
        return _WORD_END.split(text) if _NO_PLAIN_SPLIT.search(text) else text.split(" ")

    def learn(self) -> None:
        """Aligns all new words at once, as if they were one text."""
        data = [(" " + w).encode() for w in self.new]
        sides = self.a(self.new), self.b(self.new)
        joined = [[b"".join(map(side.tokens.__getitem__, ids)) for ids in found] for side, found in zip((self.a, self.b), sides, strict=True)]
        right = [d == a == b for d, a, b in zip(data, *joined, strict=True)]
        sides = [[ids if ok else [] for ids, ok in zip(found, right, strict=True)] for found in sides]
        a, b = (np.fromiter(chain.from_iterable(found), dtype=np.int64) for found in sides)
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b), strict=True))
        cuts_a, cuts_b = common_cuts(ends_a, ends_b)
        cuts = ends_a[cuts_a - 1]
        # Between two cuts, a link ends wherever a token of either side does.
        steps = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, steps)] << 32 | b[np.searchsorted(ends_b, steps)]

        written_a, written_b = a.copy(), b.copy()
        written_a[cuts_a - 1] += self.ids  # followed by | instead of ,
        written_b[cuts_b - 1] += 2 * self.ids  # followed by ;
        order = np.concatenate((2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1)).argsort(kind="stable")
        text = list(map(self.written.__getitem__, np.concatenate((written_a, written_b))[order].tolist()))
        n_a, n_b = ([len(ids) for ids in found] for found in sides)
        to = np.cumsum(np.add(n_a, n_b)).tolist()
        self.groups += ["".join(text[i:j]) for i, j in zip([0, *to], to, strict=False)]

        ends = np.cumsum([len(d) if ok else 0 for d, ok in zip(data, right, strict=True)])
        n_groups, n_links = (np.diff(np.searchsorted(at, ends, side="right"), prepend=0) for at in (cuts, steps))
        self.figures = np.concatenate((self.figures, np.stack((n_a, n_b, n_groups, n_links, ~np.array(right)), axis=1)))
        self.pairs = np.concatenate((self.pairs, pairs))
        self.characters += sum(map(len, self.new))
        self.new.clear()

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's words; a text without characters has none."""
        words = [self.words(t) if t else [] for t in texts]
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        if self.new:
            self.learn()
        found = np.split(numbers, np.cumsum([len(w) for w in words])[:-1])
        if not self.figures[numbers, 4].any():
            return found
        return [n if not self.figures[n, 4].any() else n[:0] for n in found]


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    """One per Python worker, which remembers words from task to task."""
    return Aligner(a_path, b_path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``TEXT_AT_ONCE`` bytes of text, which is their second column."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(batch):
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + TEXT_AT_ONCE, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def linked_pairs(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How many links hold each id pair linked, over all texts: ``pair`` (A's id, then B's in 32 bits), ``links``
    and whether no other id is linked to B's id more often, ``best``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path)
        seen = np.zeros(len(align.groups), dtype=np.int64)

        def counted() -> pa.RecordBatch:
            times = np.repeat(seen, align.figures[:, 3])
            pairs, at = np.unique(align.pairs, return_inverse=True)
            links = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(links, at, times)
            return pa.RecordBatch.from_arrays([pa.array(pairs[links > 0]), pa.array(links[links > 0])], names=["pair", "links"])

        for batch in _slices(batches):
            numbers = np.concatenate(align(batch.column(1).to_pylist()))
            more = np.bincount(numbers, minlength=len(align.groups))
            more[: len(seen)] += seen
            seen = more
            if align.full():
                yield counted()
                align.forget()
                seen = seen[:0]
        yield counted()

    counts = docs.mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    counts = write_table(counts, f"{new_run_dir(docs.sparkSession, 'linked_tokens')}/pairs")
    piece = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(piece.alias("piece")).agg(F.max("links").alias("highest"))
    return counts.withColumn("piece", piece).join(highest, "piece").select(
        "pair", "links", (F.col("links") == F.col("highest")).alias("best")
    )


def align_tokens(
    docs: DataFrame,
    *,
    a_path: str | None = None,
    b_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Aligns the ids of a byte-level tokenizer (A) and of a sentence-piece model (B), for every row.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of A and of B between two cuts.
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count ids, groups and links.  A
    pair of ids is as common as the links that hold it, over all rows:
    ``count_sum`` adds this up over a row's links, and ``n_best`` counts links that
    are the commonest of their B id, ties included.

    Null and empty texts have no tokens, nor have texts that a tokenizer does not
    give back byte for byte: all counts are 0 and ``groups`` is empty.  Repeated rows
    count one by one; other columns are dropped.  The files default to those in the
    folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = os.environ.get("TOKENIZER_DIR", "")
    a_path = a_path or os.path.join(folder, "byte_bpe_50k.json")
    b_path = b_path or os.path.join(folder, "piece_bpe_32k.model")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pairs = write_table(linked_pairs(texts, a_path, b_path), f"{new_run_dir(spark, 'linked_tokens')}/best_pairs")
    blocks = max(1, -(-pairs.count() // PAIRS_AT_ONCE))

    def describe(block: DataFrame, last: bool):
        table = block.orderBy("pair").toArrow()
        sent = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "links", "best")])

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            align = aligner(a_path, b_path)
            pair, links, best = sent.value
            sums = np.zeros((0, 2), dtype=np.int64)

            def learnt() -> np.ndarray:
                """For each new word, its links that are best and the counts of all, as far as this block knows them."""
                new = align.figures[len(sums) :, 3]
                word = np.repeat(np.arange(len(new)), new)
                wanted = align.pairs[len(align.pairs) - len(word) :]
                at = np.minimum(np.searchsorted(pair, wanted), max(len(pair) - 1, 0))
                known = pair[at] == wanted if len(pair) else np.zeros(len(wanted), dtype=bool)
                out = np.zeros((len(new), 2), dtype=np.int64)
                np.add.at(out, word[known], np.stack((best[at[known]], links[at[known]]), axis=1))
                return out

            for batch in _slices(batches):
                found = align(batch.column(1).to_pylist())
                sums = np.concatenate((sums, learnt()))
                figures = np.array([align.figures[n, :4].sum(axis=0) for n in found])
                scores = np.array([sums[n].sum(axis=0) for n in found])
                groups = ["".join(map(align.groups.__getitem__, n.tolist()))[:-1] if last else "" for n in found]
                before = np.stack([batch.column(c).to_numpy() for c in (2, 3)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.nulls(len(batch), pa.string()) if last else batch.column(1),
                     *(pa.array(c) for c in (scores + before).T), *(pa.array(c) for c in figures.T), pa.array(groups, pa.string())],
                    names=names,
                )
                if align.full():
                    align.forget()
                    sums = sums[:0]

        return rows

    id_type = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text", "n_best", "count_sum", "n_a", "n_b", "n_groups", "n_links", "groups"]
    schema = f"doc_id {id_type}, text string, " + ", ".join(f"{n} long" for n in names[2:-1]) + ", groups string"
    result = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(blocks):
        last = k == blocks - 1
        block = pairs.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == k)
        result = result.select(*names[:4]).mapInArrow(describe(block, last), schema)
        if not last:
            result = write_table(result, f"{new_run_dir(spark, 'linked_tokens')}/rows")
    return result.drop("text")
