"""How the tokens of two tokenizers correspond, text by text and over a corpus.

The tokens of both sides are laid over the bytes of the text. An as-of join
finds, for the start of every token, the token of the other side that covers
it; both directions together give all overlaps. Where two overlapping tokens
end at the same byte, both sides can be cut: the tokens between two such cuts
are a group that means the same under either tokenizer.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored
from .words import blocks, text_bytes

DEFAULT_BYTE_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

#: Stands for a blank in the piece vocabulary.
BLANK = "▁"

#: Words whose pieces a task remembers at a time.
REMEMBERED = 400_000

#: How byte-level BPE tokenizers split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A group with more pairs than this is counted by its different ids first.
MANY_PAIRS = 4096

#: Different pairs of ids of a corpus that every task may hold (about 100 MB).
MOST_PAIRS = 1_000_000

class ByteEncoder:
    """Token ids (4 bytes each) under a byte-level BPE tokenizer, which can spell any text.

    ``sizes`` is the number of bytes that each token stands for.
    """

    #: Texts with runs this long are left to the tokenizer, whose time does not grow with their square.
    _LONG = re.compile(r"\S{1000}|\s{1000}")

    def __init__(self, tokenizer_file: str | None):
        from tokenizers import Tokenizer

        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_TOKENIZER)
        self.tokenizer = Tokenizer.from_file(path)
        # The names of special tokens are ordinary text here.
        self.tokenizer.encode_special_tokens = True
        self.merge = self._merger(os.path.splitext(path)[0] + ".tiktoken")
        vocabulary = self.tokenizer.get_vocab()
        # Every character of a token's name stands for one byte.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)

    @staticmethod
    def _merger(ranks_file: str):
        """A faster encoder, where the same vocabulary lies beside as a list of ranks."""
        if not os.path.exists(ranks_file):
            return None
        from tiktoken import Encoding

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        if self.merge and not self._LONG.search(text):
            return array("i", self.merge(text)).tobytes()
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class PieceEncoder(dict):
    """Token ids (4 bytes each) under a SentencePiece model that puts a blank before each text.

    No piece goes on after a word's end, so every different word, with the
    blanks before it, is encoded once. ``lossy`` holds those that their pieces
    do not spell exactly.
    """

    _WORDS = re.compile(" *[^ ]+| +")

    def __init__(self, model_file: str | None):
        import sentencepiece

        super().__init__()
        self.lossy: set[str] = set()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL))
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.words = re.compile(".+", re.DOTALL) if any(BLANK in p.lstrip(BLANK) for p in pieces) else self._WORDS
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of whole texts that begin with a blank; None for a text that they do not spell."""
        found = [self.words.findall(text) for text in texts]
        met = set().union(*found)
        if len(self) + len(met) > REMEMBERED:
            self.clear()
        new = list(met.difference(self))
        # The model adds the first blank itself, but none to an empty text.
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)):
            ids = ids or [self.model.piece_to_id(BLANK)]
            self[word] = array("i", ids).tobytes()
            if b"".join(map(self.bytes.__getitem__, ids)) != word.encode():
                self.lossy.add(word)
        return [b"".join(map(self.__getitem__, words)) if self.lossy.isdisjoint(words) else None for words in found]


def _closing(doc_a: np.ndarray, sizes_a: np.ndarray, doc_b: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The overlapping tokens that end at the same byte, in order, for all texts of a block."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    a = pd.DataFrame({"doc": doc_a, "start": ends_a - sizes_a, "a": np.arange(len(ends_a))})
    b = pd.DataFrame({"doc": doc_b, "start": ends_b - sizes_b, "b": np.arange(len(ends_b))})
    overlaps = pd.concat([pd.merge_asof(a, b, on="start", by="doc"), pd.merge_asof(b, a, on="start", by="doc")])[["a", "b"]].to_numpy(np.int64)
    overlaps = overlaps[ends_a[overlaps[:, 0]] == ends_b[overlaps[:, 1]]]
    return np.unique(overlaps[:, 0]), np.unique(overlaps[:, 1])


def _pairs(ids_a: np.ndarray, ids_b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different pairs of ids that share a group, text by text, and how often: ``doc, a, b, times``."""
    n_a, n_b = np.diff(from_a), np.diff(from_b)
    few = n_a * n_b <= MANY_PAIRS
    repeats = np.where(few, n_b, 0)
    group = np.repeat(np.arange(len(n_a)), n_a)
    a = np.repeat(np.arange(len(ids_a)), repeats[group])
    within = np.arange(len(a)) - np.repeat(np.cumsum(repeats[group]) - repeats[group], repeats[group])
    b = from_b[group[a]] + within
    docs, lefts, rights, times = [doc[group[a]]], [ids_a[a]], [ids_b[b]], [np.ones(len(a), np.int64)]
    for g in np.flatnonzero(~few):
        x, nx = np.unique(ids_a[from_a[g] : from_a[g + 1]], return_counts=True)
        y, ny = np.unique(ids_b[from_b[g] : from_b[g + 1]], return_counts=True)
        docs.append(np.full(len(x) * len(y), doc[g]))
        lefts.append(np.repeat(x, len(y)))
        rights.append(np.tile(y, len(x)))
        times.append(np.outer(nx, ny).ravel())
    doc, a, b, times = map(np.concatenate, (docs, lefts, rights, times))
    key = (doc.astype(np.int64) << 40) | (a.astype(np.int64) << 20) | b.astype(np.int64)
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    return key[first] >> 40, (key[first] >> 20) & 0xFFFFF, key[first] & 0xFFFFF, np.add.reduceat(times[order], first) if len(key) else times


def _written(ids_a: np.ndarray, ids_b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray, marked: np.ndarray, size: int) -> list[str]:
    """All ids in the order of their groups, each with the mark that follows it."""
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[from_a[1:] - 1], last_b[from_b[1:] - 1] = 1, 2
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + np.repeat(from_b[:-1], np.diff(from_a))] = last_a * size + ids_a
    order[np.arange(len(ids_b)) + np.repeat(from_a[1:], np.diff(from_b))] = last_b * size + ids_b
    return marked[order].tolist()


def align_tokenizers(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", byte_tokenizer: str | None = None, piece_model: str | None = None
) -> DataFrame:
    """Align the tokens of every whole text under a byte-level BPE (a) and a SentencePiece model (b).

    Both sides encode the text with a blank before it. Returns one row per row
    of ``docs``: ``id_col``, the numbers ``n_a`` and ``n_b`` of tokens,
    ``n_groups``, ``n_links`` (pairs of tokens in the same group), ``groups``
    (ids written as ``a1,a2|b1;a3|b2,b3``) and ``pairs``, an array of the
    different pairs of ids ``a, b`` in one group and how many ``times`` each
    is found. Null and empty texts, and texts that either side cannot spell
    exactly, have no tokens: zeros, an empty text and an empty array. Null and
    repeated ids are kept; other columns are not read. Texts are aligned in
    blocks of half a megabyte, a longer one alone. Files are paths that every
    executor can open; without them they are taken from ``TOKENIZER_DIR``.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = ByteEncoder(byte_tokenizer), PieceEncoder(piece_model)
        size = max(len(one.sizes), len(two.sizes))
        marked = np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)
        for batch in batches:
            texts = batch.column(1)
            for first, last in blocks(text_bytes(texts)[1]):
                whole = [" " + text if text else "" for text in texts[first:last].to_pylist()]
                coded = [(b"", b"") if pieces is None else (one.encode(text), pieces) for text, pieces in zip(whole, two.encode(whole))]
                yield from_block(batch.column(0)[first:last], coded, one.sizes, two.sizes, marked, size)

    def from_block(keys: pa.Array, coded: list[tuple[bytes, bytes]], sizes_a: np.ndarray, sizes_b: np.ndarray, marked: np.ndarray, size: int) -> pa.RecordBatch:
        n = len(coded)
        (ids_a, n_a), (ids_b, n_b) = ((np.frombuffer(b"".join(x), "<i4"), np.array([len(i) // 4 for i in x])) for x in zip(*coded))
        doc_a = np.repeat(np.arange(n), n_a)
        close_a, close_b = _closing(doc_a, sizes_a[ids_a], np.repeat(np.arange(n), n_b), sizes_b[ids_b])
        from_a, from_b = np.concatenate(([0], close_a + 1)), np.concatenate(([0], close_b + 1))
        doc = doc_a[close_a]
        links = np.bincount(doc, np.diff(from_a) * np.diff(from_b), n).astype(np.int64)
        written = _written(ids_a, ids_b, from_a, from_b, marked, size)
        cuts = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
        of, a, b, times = _pairs(ids_a, ids_b, from_a, from_b, doc)
        pairs = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a, b, times)], names=["a", "b", "times"])
        return pa.record_batch(
            [
                keys, pa.array(n_a), pa.array(n_b), pa.array(np.bincount(doc, minlength=n)), pa.array(links),
                pa.array(["".join(written[x:y])[:-1] for x, y in zip(cuts, cuts[1:])], pa.string()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32()), pairs),
            ],
            names=[id_col, "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"],
        )

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<struct<a:int,b:int,times:int>>"
    )


def with_agreement(aligned: DataFrame) -> DataFrame:
    """Measure each text's links by how common their pairs of ids are in all texts.

    ``aligned`` has a column ``pairs`` as ``align_tokenizers`` returns it. Its
    place takes ``n_best``, the links whose pair is found in more texts than
    any other pair with the same a (or in as many), and ``count_sum``, the
    number of texts that have the pair, summed over all links. Texts without
    links have zeros. The other columns and repeated rows are kept.
    """
    table = stored(aligned.withColumn("_text", F.monotonically_increasing_id()), "aligned")
    pairs = table.select("_text", F.explode("pairs").alias("pair")).select("_text", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("texts"))
    best = F.max("texts").over(Window.partitionBy("a"))
    counts = stored(counts.withColumn("best", (F.col("texts") == best).cast("int")), "pairs")
    if counts.count() <= MOST_PAIRS:
        counts = F.broadcast(counts)
    sums = pairs.join(counts, ["a", "b"]).groupBy("_text").agg(
        F.sum(F.col("times").cast("bigint") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum")
    )
    return table.drop("pairs").join(sums, "_text", "left").drop("_text").fillna(0, ["n_best", "count_sum"])
