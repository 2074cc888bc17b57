"""Alignment of two tokenizers against whole encodings and a plain search for common ends."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import tokenizer_alignment
from shelfwise.llm.tokenizer_alignment import BLANK, align_tokenizers, with_agreement

TEXTS = [
    None, "", " ", "a", "a ", "The quick brown fox, it's  here.\n\n  Next\tline \n end", "<|endoftext|> and </s> are plain text",
    "naïve café – 日本語 ½ ① \x00\x1c!\x1c \xa0  x", "with ▁ inside", "x" * 3000, " " * 999 + "end", "the cat and the dog and the cat", "the cat and the dog and the cat", "🙂🙃" * 40,
]


@pytest.fixture(scope="module")
def encoders():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    one = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    return one, sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _ends(sizes):
    total = 0
    return [total := total + n for n in sizes]


def _plainly(text, encoders):
    """Groups of ids as two lists each."""
    one, two = encoders
    if not text:
        return []
    a = one.encode(" " + text, add_special_tokens=False).ids
    b = two.encode(text)
    pieces = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace(BLANK, " ").encode() for i in b]
    if b"".join(pieces) != (" " + text).encode():
        return []
    ends_a, ends_b = _ends(len(one.id_to_token(i)) for i in a), _ends(map(len, pieces))
    groups, last = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(a, ends_a) if last < e <= end], [i for i, e in zip(b, ends_b) if last < e <= end]))
        last = end
    return groups


@pytest.mark.parametrize("many", [4096, 0])
def test_alignment_matches_whole_encodings(spark, encoders, monkeypatch, many):
    monkeypatch.setattr(tokenizer_alignment, "MANY_PAIRS", many)
    plain = [_plainly(t, encoders) for t in TEXTS]
    linked = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in plain]
    texts, best = Counter(p for pairs in linked for p in pairs), defaultdict(int)
    for (a, _), n in texts.items():
        best[a] = max(best[a], n)
    # An extra column with the name of a result must not matter.
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    aligned = align_tokenizers(docs)
    rows = {r["doc_id"] or 0: r for r in with_agreement(aligned).collect()}
    assert len(rows) == len(TEXTS)
    for i, groups in enumerate(plain):
        r = rows[i]
        assert r["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), TEXTS[i]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert r["n_links"] == sum(linked[i].values())
        assert r["n_best"] == sum(n for p, n in linked[i].items() if texts[p] == best[p[0]])
        assert r["count_sum"] == sum(n * texts[p] for p, n in linked[i].items())
    assert not plain[8] and sum(map(bool, plain)) == len(TEXTS) - 3


def test_word_by_word_encoding_equals_whole_texts(spark, encoders, location):
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    got = {r["doc_id"]: r["groups"] for r in align_tokenizers(docs).select("doc_id", "groups").collect()}
    for doc_id, text in docs.where("length(text) < 3000").collect():
        assert got[doc_id] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in _plainly(text, encoders))


def test_alignment_of_nothing(spark, encoders):
    assert with_agreement(align_tokenizers(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
