"""Token alignment, the token store and hard negatives against brute force on rows made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tomescope.llm import hard_negatives as hard
from tomescope.llm import packing
from tomescope.llm import token_alignment as alignment
from tomescope.llm import token_store as store
from tomescope.llm.token_alignment import align_tokens, aligner
from tomescope.llm.token_store import WrongDictionary, write_token_store

ODD = [
    None, "", " ", "a", " a", "a ", "a  ", "  a  b\n\n c \t d", "line\nline \n next", "no-break \n and  x",
    "<|endoftext|> <s> </s> plain", "naïve café Übergröße", "日本語 の テキスト", "x▁y", "it's 3,000 things", "\x00 \x1c y",
    "emoji 👩‍👩‍👧 end", "   ", "\n", "word " * 3000,
]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")


def brute_force_alignment(texts):
    """Aligns whole texts, token pair by token pair."""
    folder = os.environ["TOKENIZER_DIR"]
    whole = aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found, common = [], collections.Counter()
    for text in texts:
        data = b" " + (text or "").encode()
        sides = []
        for side in (whole.a, whole.b):
            tokens, end = [], 0
            for i in side([text])[0] if text else []:
                tokens.append((i, end, end + len(side.tokens[i])))
                end = tokens[-1][2]
            sides.append(tokens)
        if any(b"".join(s.tokens[i] for i, _, _ in t) != data for s, t in zip((whole.a, whole.b), sides, strict=True)):
            sides = [[], []]
        a, b = sides
        links, first = [], 0
        for i, begin, end in a:
            while first < len(b) and b[first][2] <= begin:
                first += 1
            k = first
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        common.update(links)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            ",".join(str(i) for i, _, e in a if lo < e <= hi) + "|" + ",".join(str(i) for i, _, e in b if lo < e <= hi)
            for lo, hi in zip([0, *cuts], cuts, strict=False)
        ] if len(a) < 2000 else None
        found.append((len(a), len(b), len(cuts), links, groups))
    best = collections.defaultdict(int)
    for (_, b), n in common.items():
        best[b] = max(best[b], n)
    return [
        (n_a, n_b, n, len(links), sum(common[p] == best[p[1]] for p in links), sum(common[p] for p in links), groups)
        for n_a, n_b, n, links, groups in found
    ]


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 40])
def test_alignment(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    pick = random.Random(3)
    letters = "aeinrst  \n\té.,'1"
    texts = [*ODD, *("".join(pick.choices(letters, k=60)) for _ in range(60)), "same text", "same text"]
    rows = align_tokens(table(spark, texts)).orderBy("doc_id").collect()
    for row, text, want in zip(rows, texts, brute_force_alignment(texts), strict=True):
        got = (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum)
        assert got == want[:6], text
        assert want[6] is None or row.groups == ";".join(want[6]), text
    assert align_tokens(table(spark, [])).count() == 0


def test_tokenizer_remembers_words_in_little_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = packing.WordTokenizer(path)
    pick = random.Random(12)
    words = ["".join(pick.choices("aeinrst", k=9)).encode() for _ in range(30_000)]  # made up for the test
    tracemalloc.start()
    coder([b" ".join(words)])
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken < 350 * len(words)


def test_tokenizer_forgets_later_words_first(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    monkeypatch.setattr(packing, "LASTING_WORDS", 20)
    coder, plain, pick = packing.WordTokenizer(path), Tokenizer.from_file(path), random.Random(13)
    frequent = "The light novel, Größe of volume 12."
    for _ in range(20):
        texts = [f"{frequent} {''.join(pick.choices('aeinrst ', k=90))}" for _ in range(3)]
        got = [ids.tolist() for ids in coder([t.encode() for t in texts])]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert list(coder.numbers)[:7] == frequent.encode().split()
    coder([b""])
    assert len(coder.numbers) == 20


def test_token_store_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pick = random.Random(4)
    texts = [*ODD, *(" ".join(pick.choices(["the", "volume", "Größe", "of", "light", "novel."], k=pick.randint(1, 300))) for _ in range(300))]
    docs = table(spark, texts).withColumn("doc_id", F.col("doc_id") * 7 % 1000)
    docs = docs.union(docs.filter("doc_id = 700")).union(spark.createDataFrame([(None, "no id", "x")], docs.schema))
    saved = write_token_store(docs.repartition(5), f"{tmp_path}/store")
    rows = saved.read().collect()
    want = collections.defaultdict(list)
    for r in docs.collect():
        ids = coder.encode(r.text or "", add_special_tokens=False).ids + [1]
        want[r.doc_id].append(np.array(ids, dtype="<u4").tobytes())
    before = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == before and bytes(r.tokens) in want[r.doc_id] and r.n_tokens * 4 == len(r.tokens)
        before += r.n_tokens
    ids = [r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))

    some = saved.read(spark.createDataFrame([(7,), (14,), (-5,)], "wanted long")).collect()
    assert {r.doc_id for r in some} == {7, 14}
    digest = saved.index().select(F.sum(F.col("size"))).first()[0]
    assert digest < before * 2  # smaller than the plain ids

    other = spark.createDataFrame([(bytearray(b"other"), "00" * 32)], "data binary, sha256 string")
    other.write.mode("overwrite").parquet(f"{tmp_path}/store/dictionary")
    with pytest.raises(Exception, match=WrongDictionary.__name__):
        store.TokenStore(spark, f"{tmp_path}/store").read().collect()
    assert write_token_store(table(spark, []), f"{tmp_path}/empty").read().count() == 0


def brute_force_negatives(rows, every, positives=5, negatives=3):
    rows = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows]
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, other, w in rows)
        for s, j, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            fits = [n for n in scored if n[2] != label and 50 * -s <= 100 * -n[0] <= 95 * -s]
            for rank, (t, k, _) in enumerate(fits[:negatives], 1):
                yield i, j, rank, k, -s, -t


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard, "ANCHORS_AT_ONCE", 9)
    monkeypatch.setattr(hard, "ROWS_AT_ONCE", 150)
    random_state = np.random.default_rng(2)
    centres = random_state.normal(size=(12, 10)) / 3
    rows = [(i, int(random_state.integers(4)), (centres[i % 12] + random_state.normal(size=10) / 9).tolist()) for i in range(500)]
    rows += [(500 + i, i % 3, rows[40][2]) for i in range(60)]  # many equal vectors
    rows += [(600, 1, [0.5] * 4), (601, 2, []), (602, 2, [0.0] * 10)]
    bad = [(610, None, rows[0][2]), (620, 1, None), (630, 1, [float("nan")] * 10), (640, 2, [1.0, None]), (650, 2, [float("inf")])]
    frame = spark.createDataFrame([*rows, *bad, rows[3]], "vec_id long, label int, embedding array<float>")
    frame = frame.withColumn("score", F.lit("clash")).repartition(4)
    found = {tuple(r) for r in hard.hard_negatives(frame, lambda i: i % 10 == 0).collect()}
    assert found == set(brute_force_negatives(rows, 10)) and found
    assert hard.hard_negatives(frame.limit(0), lambda i: i % 10 == 0).count() == 0
    assert hard.hard_negatives(frame, lambda i: i < 0).count() == 0


def test_index_stops_early():
    """A search for few rows leaves most cells of clustered vectors unvisited."""
    random_state = np.random.default_rng(1)
    centres = random_state.normal(size=(16, 8))
    vectors = np.floor(256 * (centres[np.arange(4000) % 16] + random_state.normal(size=(4000, 8)) / 50))
    codebooks = [hard._fit_codes(vectors[:, :4], 16), hard._fit_codes(vectors[:, 4:], 16)]
    index = hard.MultiIndex(np.arange(4000), np.zeros(4000), vectors, codebooks)
    best, visited = hard.Best(5, -np.inf, np.inf), 0
    for bound, cell in index.visit(vectors[0]):
        if not best.wants(bound):
            break
        best.add(index.vectors[cell] @ vectors[0], index.ids[cell])
        visited += cell.stop - cell.start
    want = sorted((-s, i) for i, s in enumerate((vectors @ vectors[0]).tolist()))[:5]
    assert best.rows == want and visited < 1500
