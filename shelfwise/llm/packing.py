"""Packing tokenised documents into training sequences by best fit, decreasing.

Longest piece first, every piece goes into the open sequence with the least
room that still fits it. All pieces of one length are alike, so the packing is
decided on the number of pieces per length. That table has at most one row per
length whatever the size of the corpus, and so has the resulting plan; the
packing is nevertheless the one that a single pass over all pieces would give.
Tasks then look their own pieces up in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

#: Words whose ids a task remembers at a time.
REMEMBERED = 400_000

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


class WordEncoder(dict):
    """Little-endian 4-byte token ids of texts under a byte-level BPE tokenizer.

    Such a tokenizer never joins a non-blank with a blank after it, nor a
    letter with punctuation after it, so a text can be cut there. Each
    different piece (blanks and the word after them) is tokenised once and
    then looked up.
    """

    _LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
    _PIECES = re.compile(rf"\s*[{_LETTERS}]++(?=[\x00-/:-@\[-`{{-~]|\Z)|\s*\S+|\s+", re.ASCII)

    _WORD = re.compile(rf"[ \n]?[{_LETTERS}]+")

    def __init__(self, tokenizer_file: str | None):
        from tokenizers import Tokenizer

        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self._merger(os.path.splitext(path)[0] + ".tiktoken")

    @staticmethod
    def _merger(ranks_file: str):
        """A faster encoder of single words, where the same vocabulary lies beside as a list of ranks."""
        if not os.path.exists(ranks_file):
            return None
        from tiktoken import Encoding

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return Encoding("words", pat_str=r" ?\p{L}+|\s", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if self.merge and self._WORD.fullmatch(piece):
            ids = self.merge(piece)
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self._PIECES.findall(text or "")))


def _pieces(capacity: int, end_id: int, tokenizer_file: str | None, keep_ids: bool):
    """Tokenise documents and cut those longer than ``capacity``."""
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        task = TaskContext.get().partitionId()
        met = [0] * (capacity + 1)
        for batch in batches:
            rows, cuts = [], []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total, start, piece = len(ids) // 4, 0, 0
                length = total % capacity or capacity
                while start < total:
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((i, piece, start, length, zlib.crc32(part), met[length]))
                    if keep_ids:
                        cuts.append(part)
                    met[length] += 1
                    start, piece, length = start + length, piece + 1, capacity
            i, piece, start, length, crc, nth = np.array(rows, np.int64).reshape(-1, 6).T
            columns = {
                "id": batch.column(0).take(pa.array(i)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array(crc),
                "task": pa.array(np.full(len(rows), task, np.int64)),
                "nth": pa.array(nth),
            }
            if keep_ids:
                columns["ids"] = pa.array(cuts, pa.binary())
            yield pa.record_batch(columns)

    return run


class _OpenRooms:
    """Segment tree over the capacities 0 to ``capacity``: which have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << (capacity + 1).bit_length()
        self.any = bytearray(2 * self.size)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self.size
        self.any[at] = is_open
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The least capacity of at least ``length`` with an open sequence."""
        at = length + self.size
        while not self.any[at]:
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        return at - self.size


class Placement(NamedTuple):
    """Where pieces ``first`` onwards of one length go: one to each of ``width`` sequences, then a next layer."""

    length: int
    first: int
    sequence: int
    width: int
    offset: int


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Best fit decreasing over ``counts`` pieces per length.

    A piece that leaves a sequence with room for another of its length leaves
    it the tightest, so each sequence takes as many as fit before the next one
    does. Runs of sequences in the same state are therefore filled together.
    """
    rooms, runs, plan, used = _OpenRooms(capacity), defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        done, count = 0, counts[length]
        while done < count:
            room = rooms.tightest(length)
            left = count - done
            if room is None:
                room = capacity
                first, width = used, -(-left // (capacity // length))
                used += width
            else:
                first, width = runs[room].pop()
                if not runs[room]:
                    rooms.mark(room, False)
            fit = room // length
            full = min(width, left // fit)
            states = [(first, full, fit)]
            if full < width:
                rest = left - full * fit
                states += [(first + full, int(rest > 0), rest), (first + full + (rest > 0), width - full - (rest > 0), 0)]
            for start, size, each in states:
                if size and each:
                    plan.append(Placement(length, done, start, size, capacity - room))
                    done += size * each
                if size and (after := room - each * length):
                    runs[after].append((start, size))
                    rooms.mark(after, True)
    return plan


def _place(plan: list[Placement]):
    """Give every piece its sequence and offset."""
    order = np.array(sorted(plan), np.int64).reshape(-1, 5)
    keys = (order[:, 0] << 48) + order[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            _, first, sequence, width, offset = order[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            layer, column = np.divmod(rank - first, width)
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.record_batch(
                [*(batch.column(n) for n in kept), pa.array(sequence + column), pa.array(offset + layer * length)],
                names=[*kept, "sequence_id", "offset"],
            )

    return run


def pack_sequences(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Every document's ids are followed by ``end_id``. Documents longer than a
    sequence are cut into pieces of ``capacity`` tokens, of which the first
    may be shorter. Returns one row per piece: ``id_col``, ``piece`` (from 0),
    ``start`` in the document, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` in the sequence and, unless ``keep_ids`` is off, the ``ids``
    themselves as little-endian 4-byte numbers.

    Null and empty texts consist of ``end_id`` alone. Rows with null or
    repeated ids are packed like any other. ``tokenizer_file`` is a byte-level
    BPE tokenizer that every executor can open; without it, tasks take
    ``byte_bpe_50k.json`` from the folder in ``TOKENIZER_DIR``.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    ids = ", ids binary" if keep_ids else ""
    pieces = stored(
        source.mapInArrow(
            _pieces(capacity, end_id, tokenizer_file, keep_ids), f"{schema}, task bigint, nth bigint{ids}"
        ),
        "pieces",
    )
    per_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(starts, ["task", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else []), (F.col("base") + F.col("nth")).alias("rank")
    )
    placed = ranked.mapInArrow(_place(best_fit_plan(counts, capacity)), f"{schema}{ids}, sequence_id bigint, offset bigint")
    return placed.withColumnRenamed("id", id_col)
