"""Alignments against whole-text encodings compared byte by byte."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from conftest import ODD, prose

from ledgerflow.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoders():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=FILES[1]), decoders.ByteLevel()


def whole_text(text: str | None, encoders) -> tuple[list, list, str]:
    """Tokens of both kinds as (id, start, end) and the digest of the groups, from one encoding of the whole text."""
    first, second, _ = encoders
    if not text:
        return [], [], ""
    letter = {c: i for i, c in enumerate(T._byte_letters())}
    a = [(i, bytes(letter[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    want = (" " + text).encode()
    if b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
        return [], [], ""

    def spans(tokens):
        at, out = 0, []
        for i, own in tokens:
            out.append((i, at, at := at + len(own)))
        return out

    a, b = spans(a), spans(b)
    groups, start = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return a, b, sha256(";".join(groups).encode()).hexdigest()


def check(spark, encoders, texts):
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, row string, links int").repartition(3)
    documents, pairs = T.align_tokens(docs, *FILES)
    got = {r.doc_id: r for r in documents.collect()}
    found = [whole_text(t, encoders) for t in texts]
    links = [[(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] for a, b, _ in found]
    count = Counter(x for own in links for x in own)
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    for k, ((a, b, digest), own) in enumerate(zip(found, links)):
        r = got[k]
        assert (r.n_a, r.n_b, r.n_links, r.groups_sha256) == (len(a), len(b), len(own), digest), texts[k]
        assert r.n_best == sum(count[x] == best[x[1]] for x in own) and r.count_sum == sum(count[x] for x in own)
        assert r.n_groups == len({e for *_, e in a} & {e for *_, e in b})
    assert {(r.a_id, r.b_id): (r["count"], r.best) for r in pairs.collect()} == {x: (n, n == best[x[1]]) for x, n in count.items()}


PARTS = ["Hello", "wörld", " ", "  ", "\n", "\n\n", "\t", "\r\n", "'s", "12345", "don't", "ﬁ", "日本語", "🙂👍🏽", "é", "<|endoftext|>", "<s>",
         "<0x0A>", " ", "...", "==", "for(i=0;", "\x1c", "!", "a", "_x"]


@pytest.mark.parametrize("shared", [1 << 20, 40])
def test_alignments_equal_whole_text_encodings(spark, encoders, monkeypatch, shared):
    """Also where most pairs are joined instead of sent to the tasks."""
    monkeypatch.setattr(T, "SHARED_PAIRS", shared)
    r = random.Random(shared)
    texts = ["".join(r.choices(PARTS, k=r.randint(1, 25))) for _ in range(150)] + ["x▁y", "▁", "a\0b"]
    check(spark, encoders, texts + [t[:3000] if t else t for _, t in ODD] + [prose(3, 400, 20)] * 3)


def test_repeated_rows_and_empty_tables(spark, table):
    documents, _ = T.align_tokens(table(ODD), *FILES)
    got = documents.collect()
    assert len(got) == len(ODD) and len({tuple(r) for r in got if r.doc_id == 4}) == 1
    documents, pairs = T.align_tokens(table([]), *FILES)
    assert documents.collect() == [] and pairs.collect() == []


def test_chunks_are_aligned_together():
    """One pass over all new chunks gives each what it gets alone, beside chunks that a tokenizer does not give back too."""
    files = open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read()
    chunks = [" Hello", "\n\nwörld", " ﬁ", " 日本語", "▁", " don't", " 12345,", "🙂"]
    together, alone, sizes = T.Aligner(*files), T.Aligner(*files), []
    together._learn(chunks)
    for chunk in chunks:
        alone._clear()
        alone._learn([chunk])
        at = together._place[chunk]
        assert (together._groups[at], together._links[at]) == (alone._groups[0], alone._links[0]), chunk
        assert together._sizes[3 * at:3 * at + 3] == alone._sizes, chunk
        sizes.append(alone._sizes[0])
    assert -1 in sizes and max(sizes) > 1
    text, ends = T.decimals(np.array([0, 9, 10, 49999]), np.frombuffer(b",|,;", np.uint8))
    assert (text.tobytes(), ends.tolist()) == (b"0,9|10,49999;", [0, 2, 4, 7, 13])
