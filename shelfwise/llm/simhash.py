"""Near duplicates by SimHash: fingerprints of 64 bits that differ in a few bits at most.

Every different fingerprint is measured once against a table of reference
fingerprints (pivots). Two fingerprints cannot be closer to each other than
any of their distances to the same pivot differ, so most pairs are ruled out
by the table alone, and only the survivors are compared bit by bit.

Pivots come in groups. Those of one group differ from a common one in bits of
one block only, so relative to it their distances depend on that block alone.
A few differing bits leave all other blocks' distances as they are: pairs are
only formed where the distances of enough blocks are equal, through an
ordinary join. Where very many fingerprints share those distances (near
copies of one text by the thousand), links come from common neighbours
instead, fingerprints one bit away from both. That needs no pairs and finds
the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .stored import stored
from .words import text_bytes

#: Blocks of bits, the pivots of each block, and the blocks that linked fingerprints have in common.
BLOCKS = 6
PIVOTS = 10
MOST_BITS = 2

#: From this many fingerprints with equal distances on, links come from common neighbours.
MANY = 64

SEED = 42


def _fingerprint(text: bytes, width: int) -> int:
    """Bit by bit the majority among the hashes of all runs of ``width`` words, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    # In the joined text, a run goes from the start of its first word to the end of its last.
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends[min(width, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    total = np.zeros(64, np.int64)
    for some in np.array_split(hashes, len(hashes) // 100_000 + 1):
        total += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """SimHash of every whole text: ``id_col`` and ``fingerprint``, a signed 64-bit number.

    Counts every run of ``width`` words (A to Z as lower case), repeated ones
    too. A text with fewer words is one run; one without words has 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            found = [_fingerprint(data[a:b].tobytes(), width) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], names=[id_col, "fingerprint"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _blocks() -> list[list[int]]:
    """The bits of every block."""
    return [b.tolist() for b in np.array_split(np.arange(64), BLOCKS)]


def pivot_groups() -> tuple[int, list[list[int]]]:
    """The common pivot, and for every block the pivots that differ from it in half of the block's bits or so."""
    rng = np.random.default_rng(64)
    common = int(rng.integers(0, 1 << 63)) * 2 + 1
    groups = []
    for block in _blocks():
        # Halves that overlap tell apart almost all values of a block.
        changes = [rng.permutation(block)[: len(block) // 2].tolist() for _ in range(PIVOTS)]
        groups.append([common ^ sum(1 << bit for bit in bits) for bits in changes])
    return common, groups


def _distance(fingerprint: Column, pivot: int) -> Column:
    return F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(pivot))))


def pivot_table(known: DataFrame) -> DataFrame:
    """``fingerprint`` with its ``distances`` to all pivots: the common one, then block by block."""
    common, groups = pivot_groups()
    pivots = [common, *(p for group in groups for p in group)]
    return known.select("fingerprint", F.array(*(_distance(F.col("fingerprint"), p).cast("tinyint") for p in pivots)).alias("distances"))


def _equal_distances(table: DataFrame) -> DataFrame:
    """``fingerprint, key`` for every choice of blocks that a link may change; equal keys mean equal distances in all others."""
    def relative(block: int) -> Column:
        first = 1 + block * PIVOTS
        return F.xxhash64(*(F.col("distances")[i] - F.col("distances")[0] for i in range(first, first + PIVOTS)))

    blocks = table.select("fingerprint", F.array(*map(relative, range(BLOCKS))).alias("blocks"))
    keys = [
        F.xxhash64(F.lit(i), *(F.col("blocks")[block] for block in range(BLOCKS) if block not in changed))
        for i, changed in enumerate(combinations(range(BLOCKS), MOST_BITS))
    ]
    return blocks.select("fingerprint", F.explode(F.array(*keys)).alias("key"))


def _pair_links(few: DataFrame, table: DataFrame) -> DataFrame:
    """Links among fingerprints with equal distances: ruled out by the pivot table, then verified."""
    x, y = few.alias("x"), few.alias("y")
    pairs = x.join(y, F.expr("x.key = y.key AND x.fingerprint < y.fingerprint")).select(
        F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")
    ).distinct()
    near = (
        pairs.join(table.toDF("a", "left"), "a").join(table.toDF("b", "right"), "b")
        .where(F.array_max(F.zip_with("left", "right", lambda p, q: F.abs(p - q))) <= MOST_BITS)
    )
    return near.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS).select("a", "b")


def _neighbour_links(many: DataFrame) -> DataFrame:
    """Links among fingerprints that have a neighbour in common, itself or one bit away.

    Two fingerprints have one exactly if they differ in two bits at most. A
    neighbour has no more than 65 fingerprints, which link with their least.
    """
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(_signed(1 << bit)) for bit in range(64)))
    met = many.select("fingerprint").distinct().withColumn("near", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("fingerprint")))))
    least = F.min("fingerprint").over(Window.partitionBy("near"))
    return met.select(least.alias("a"), F.col("fingerprint").alias("b")).where("a < b").distinct()


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """Group texts whose fingerprints are connected by links of two differing bits at most.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group. Texts without
    words, null ones included, share the fingerprint 0 and are linked like any
    others. Rows with a repeated id are all returned; a null id is a group's
    id only if it has no other. Other columns are not read.
    """
    marked = stored(fingerprints(docs, id_col=id_col, text_col=text_col, width=width).withColumnRenamed(id_col, "id"), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "classes")
    table = stored(pivot_table(classes), "pivots")
    keyed = _equal_distances(table)
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keyed.join(shared, "key"), "met")
    links = _pair_links(met.where(F.col("n") <= MANY), table).union(_neighbour_links(met.where(F.col("n") > MANY)))
    found = classes.join(connected_components(links).withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = found.join(found.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
