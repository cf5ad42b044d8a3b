"""Token alignment against whole-text encoding with the tokenizers' own libraries; texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from branchpulse.llm import token_alignment as alignment
from branchpulse.llm.incidence import Incidence, row_products
from branchpulse.llm.merges import byte_characters

TEXTS = [None, "", " ", "   ", "\n", "The bank's branch is open.", " a  b   c ", "tab\tand \n newline\n\n end ", "café à la Straße — “ok” 日本 語",
         "a　b  c  d", "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b fine", "👍🏽 é \x00 \x1c x", "unbelievable misunderstandings " * 40,
         "x" * 3000, "The bank's branch is open."]
SCHEMA = "doc_id long, text string, pairs string, n_a int, row int"


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.read_tokenizers()


@pytest.fixture(scope="module")
def whole_texts(tokenizers):
    """For every text both libraries' (id, first byte, end byte) tokens, none if one of them changes the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(tokenizers[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=tokenizers[1])
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    a_bytes = lambda i: bytes(byte_of[c] for c in first.id_to_token(i))
    b_bytes = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, table):
        ends = np.cumsum([len(table(i)) for i in ids]).tolist()
        return list(zip(ids, [0, *ends], ends)), b"".join(map(table, ids))

    found = []
    for text in TEXTS:
        a, joined_a = spans(first.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes)
        b, joined_b = spans(second.encode(text or ""), b_bytes)
        found.append((a, b) if text and joined_a == joined_b == f" {text}".encode() else ([], []))
    return found


def frame(spark):
    return spark.createDataFrame([(None if i == 5 else i, text, "x", -1, 0) for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("link", [alignment.OVERLAP, alignment.GROUP, alignment.END])
def test_links_match_whole_texts(spark, tokenizers, whole_texts, link):
    got = {r["doc_id"]: r for r in alignment.align_tokens(frame(spark), tokenizers, link).collect()}
    for i, (a, b) in enumerate(whole_texts):
        row = got[None if i == 5 else i]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        group = lambda end: int(np.searchsorted(cuts, end))
        want = set()
        for x, (_, start, end) in enumerate(a):
            for y, (_, low, high) in enumerate(b):
                shared = min(end, high) - max(start, low)
                if link == alignment.OVERLAP and shared > 0:
                    want.add((x, y, shared))
                elif link == alignment.GROUP and group(end) == group(high) or link == alignment.END and end == high:
                    want.add((x, y, 1))
        assert row["a_ids"] == [t[0] for t in a] and row["b_ids"] == [t[0] for t in b]
        assert {tuple(x) for x in row["links"]} == want and len(row["links"]) == len(want)
        assert (row["pairs"], row["n_a"]) == ("x", -1)


def test_strengths_match_whole_texts(spark, tokenizers, whole_texts):
    linked, want = [], {}
    for a, b in whole_texts:
        end_b = {end: i for i, _, end in b}
        linked.append([(i, end_b[end]) for i, _, end in a if end in end_b])
    totals = Counter(pair for own in linked for pair in own)
    best = {}
    for (_, b), n in totals.items():
        best[b] = max(best.get(b, 0), n)
    for i, ((a, b), own) in enumerate(zip(whole_texts, linked)):
        groups, low = [], 0
        for cut in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append("|".join(",".join(str(t) for t, _, e in side if low < e <= cut) for side in (a, b)))
            low = cut
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want[None if i == 5 else i] = (len(a), len(b), len(groups), len(own), sum(totals[p] == best[p[1]] for p in own), sum(totals[p] for p in own), digest)
    got = alignment.link_strengths(frame(spark), tokenizers)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert alignment.link_strengths(frame(spark).limit(0), tokenizers).count() == 0


def test_aligner_starts_afresh_when_full(tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "CAPACITY", 3)
    aligner = alignment.PieceAligner(*tokenizers)
    for _ in range(2):
        for text in ("one two three four", "two five"):
            limits, rows = aligner.find([text])
            assert len(aligner.a.take(rows)) == len(text.split()) == limits[-1]


def test_products_match_dense_matrices():
    rng = np.random.default_rng(1)
    dense = [rng.random((size, 12)) < 0.3 for size in (7, 9)]
    left, right = (Incidence(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], 12) for m in dense)
    want = dense[0].astype(int) @ dense[1].T.astype(int)
    rows, columns, values = row_products(left, right.transposed())
    assert np.array_equal(np.stack([rows, columns]), np.stack(np.nonzero(want))) and np.array_equal(values, want[want > 0])
