"""Chat conversations as training tokens with a loss mask.

Roles and texts are encoded by themselves, as ordinary text, and joined by
reserved ids that no text can produce.  Control strings inside a text are escaped
as well, so the decoded form is as unambiguous as the ids.  The loss mask is the
prefix sum of +1 where an assistant's text begins and -1 behind its end mark.

Rows are formatted turn by turn, so a conversation of any length stays spread
over rows; ``position`` orders its turns.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomescope.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Puts one more backslash into everything that looks like the begin of a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role also ends at a line feed."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class ChatCodec:
    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.start = self.tokenizer.get_vocab_size()  # the first ids that the vocabulary leaves free
        self.end = self.start + 1
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def encode(self, roles: list[str], texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and loss mask of each turn."""
        segments = [s for role, text in zip(roles, texts, strict=True) for s in (escape_role(role), escape(text))]
        coded = [c.ids for c in self.tokenizer.encode_batch(segments, add_special_tokens=False)]
        for role, name, text in zip(roles, coded[::2], coded[1::2], strict=True):
            ids = np.array([self.start, *name, *self.line_feed, *text, self.end, *self.line_feed], dtype=np.int32)
            change = np.zeros(len(ids) + 1, dtype=np.int8)
            if role == "assistant":
                begin = 1 + len(name) + len(self.line_feed)
                change[begin] += 1
                change[begin + len(text) + 1] -= 1
            yield ids, np.cumsum(change[:-1], dtype=np.int8)

    def decode(self, ids: np.ndarray) -> str:
        """The formatted text, with reserved ids as control strings."""
        out, begin = [], 0
        for at in [*np.flatnonzero(ids >= self.start), len(ids)]:
            out.append(self.tokenizer.decode(ids[begin:at].tolist(), skip_special_tokens=False))
            if at < len(ids):
                out.append(START if ids[at] == self.start else END)
            begin = at + 1
        return "".join(out)

    def loss_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """The unescaped text that bears loss; reserved ids hold no text."""
        return unescape(self.tokenizer.decode(ids[(mask == 1) & (ids < self.start)].tolist(), skip_special_tokens=False))


@cache
def codec(path: str | None) -> ChatCodec:
    return ChatCodec(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def format_conversations(conversations: DataFrame, *, tokenizer: str | None = None) -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``input_ids``, ``loss_mask``.

    Turns are ordered by ``turn``, then by role and text, so repeated turn numbers
    have a fixed order; repeated rows are all kept.  Null roles and texts are
    empty.  ``tokenizer`` is the path of a byte-level tokenizer file; by default
    the one in the folder that TOKENIZER_DIR names.
    """
    ship_package(conversations.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = ([x or "" for x in batch.column(k).to_pylist()] for k in (2, 3))
            coded = list(codec(tokenizer).encode(roles, texts))
            ids = pa.array([c[0] for c in coded], pa.list_(pa.int32()))
            mask = pa.array([c[1] for c in coded], pa.list_(pa.int8()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids, mask], names=names)

    names = ["conv_id", "position", "input_ids", "loss_mask"]
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", F.row_number().over(in_order).cast("long").alias("position"), "role", "text")
    return placed.mapInArrow(encode, "conv_id long, position long, input_ids array<int>, loss_mask array<tinyint>")


TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.S)


def read_back(formatted: DataFrame, *, tokenizer: str | None = None) -> DataFrame:
    """Per conversation, what its formatted turns say: counts and digests of turns and loss text.

    Turns stream by in order, so only one turn is held at a time.
    """
    ship_package(formatted.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, _, ids, mask in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        done.append(result(current, state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = np.array(ids), np.array(mask)
                shown = codec(tokenizer).decode(ids)
                role, text = TURN.fullmatch(shown).groups()
                loss = codec(tokenizer).loss_text(ids, mask)
                state[0] += 1
                state[1].update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(shown)
            yield rows(done)
        if state is not None:
            yield rows([result(current, state)])

    def result(conv: int | None, state: list) -> tuple:
        return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(kinds)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.select("conv_id", "position", "input_ids", "loss_mask").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "position").mapInArrow(read, schema)
