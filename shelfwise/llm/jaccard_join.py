"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

Two texts are linked when their sets of shingles overlap by at least
``percent`` of their union. The join is exact, for every pair of texts, yet
forms few pairs:

* Texts with equal sets are one class and are compared once.
* Every set is indexed under its rarest shingles only, as many as a linked set
  cannot all lack. An index list keeps the *position* of its shingle in each
  set. Sets that meet at positions too deep to leave room for the needed
  overlap are skipped, and so are lists whose sets are all connected already.
* In each block of a list (sets of similar size) the set with the earliest
  position, the one with the fewest shingles of its own, is compared first.
  Sets found to be highly similar to it inherit its links, so the rest of the
  list is only compared across groups that are still apart.

Connected groups are known then, and every link lies within one. How many links
each text has is derived there from one leading set of the group, the one with
most links: its overlaps with the others say for almost every two of them that
they are linked, or cannot be. Such links are counted by adding up ranks, not
pair by pair. Only sets that differ much from the leader are compared with
those for which that leaves the answer open.

Which shingles count as rare only decides how much work is skipped: any order
gives the same links. It comes from a fixed number of counters over which the
shingles of all texts are counted, so what every task is sent never grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .stored import stored
from .words import mix, shingle_sets

#: Counters over which the shingles of all texts are counted (2 bytes each in every task), and how many make a row.
COUNTERS = 1 << 22
ROW_OF_COUNTERS = 1 << 11

#: Shingles counted at a time in a task.
COUNTED = 1_000_000

#: Slots over which the shingles of a set are counted, one byte each.
SLOTS = 256

#: Sets and shingles in a tile of a large group, about; a task holds two tiles.
TILE_SETS = 1024
TILE_SHINGLES = 1 << 20

#: Shingles in one product of matrices.
COLUMNS = 2048

#: Bits of the filter that picks the texts whose sets are needed.
FILTER_BITS = 1 << 23


def _signature(shingles: np.ndarray) -> int:
    """One number for a whole set; sets of equal size and signature are taken as equal."""
    with np.errstate(over="ignore"):
        return int(mix(shingles ^ np.uint64(len(shingles))).sum().view(np.int64))


def _spread(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each slot; 255 stands for any larger number."""
    return np.minimum(np.bincount((shingles & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS), 255).astype(np.uint8).tobytes()


def _may_overlap(percent: int):
    """Rule out pairs whose slots alone leave too little in common.

    Two sets share at most the smaller of their counts in every slot. That is
    decided on a few bytes, so only sets that are really close are compared.
    """

    @F.pandas_udf("boolean")
    def judge(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SLOTS).astype(np.int64) for x in (left, right))
        most = np.minimum(a, b).sum(axis=1)
        return pd.Series(((a == 255) & (b == 255)).any(axis=1) | ((100 + percent) * most >= percent * sizes.to_numpy()))

    return judge


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) & (COUNTERS - 1)


def _describe(width: int):
    """Per text its set's size and signature, and then the task's counters in as few bytes as they need."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, held, size, seen = pa.int64(), [], 0, np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            kind = batch.column(0).type
            sizes, signatures, spreads = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                spreads.append(_spread(shingles))
                signatures.append(_signature(shingles))
                held.append(_counter(shingles))
                size += len(shingles)
                if size >= COUNTED:
                    seen += np.bincount(np.concatenate(held), minlength=COUNTERS).astype(np.uint32)
                    held, size = [], 0
            n = batch.num_rows
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), pa.array(spreads, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["id", "n_shingles", "signature", "spread", "part", "seen"],
            )
        if held:
            seen += np.bincount(np.concatenate(held), minlength=COUNTERS).astype(np.uint32)
        parts = seen.reshape(-1, ROW_OF_COUNTERS)
        used = np.flatnonzero(parts.any(axis=1))
        for some in np.array_split(used, len(used) // 256 + 1):
            counts = [parts[i].astype(np.min_scalar_type(parts[i].max())).tobytes() for i in some]
            n = len(counts)
            yield pa.record_batch(
                [pa.nulls(n, kind), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.array(some, pa.int32()), pa.array(counts, pa.binary())],
                names=["id", "n_shingles", "signature", "spread", "part", "seen"],
            )

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counters of all tasks; the result is their order of magnitude, finely graded."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = np.frombuffer(seen, f"<u{len(seen) // ROW_OF_COUNTERS}")
            total[part] = total.get(part, 0) + counts.astype(np.int64)
    graded = [np.round(1024 * np.log2(1 + x)).astype("<u2").tobytes() for x in total.values()]
    yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(graded, pa.binary())], names=["part", "seen"])


def _index(width: int, percent: int, ranks: np.ndarray):
    """The rarest shingles of every different set of a task, with their positions."""

    def rarest(shingles: np.ndarray) -> np.ndarray:
        wanted = len(shingles) - (percent * len(shingles) + 99) // 100 + 1
        return shingles[np.argsort(ranks[_counter(shingles)], kind="stable")[:wanted]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            kept, sizes, signatures = [], [], []
            for shingles in shingle_sets(batch.column(0), width):
                key = (len(shingles), _signature(shingles))
                if len(shingles) and key not in met:
                    met.add(key)
                    kept.append(rarest(shingles))
                    sizes.append(key[0])
                    signatures.append(key[1])
            if kept:
                lengths = [len(x) for x in kept]
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate(kept).view(np.int64)),
                        pa.array(np.repeat(np.array(signatures, np.int64), lengths)),
                        pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                    ],
                    names=["shingle", "signature", "n", "position"],
                )

    return run


def _sets(width: int, bits: np.ndarray):
    """The shingles of the texts whose slot is set in ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            wanted = batch.filter(pa.array((bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1))
            found = list(shingle_sets(wanted.column(1), width))
            ends = np.cumsum([0, *map(len, found)])
            values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.record_batch(
                [wanted.column(0), pa.array(map(_signature, found), pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                names=["id", "signature", "shingles"],
            )

    return run


def _linked(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Those of ``pairs(a, b)`` of text ids whose sets overlap enough, and the sets of all pairs.

    The ids are first folded into a bit filter of fixed size, so only texts
    that may be needed are cut into shingles again and sent on.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    words = (
        needed.select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")).alias("bits"))
        .toArrow().to_pandas()
    )
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    kind = texts.schema["id"].dataType.simpleString()
    sets = texts.select("id", "text", slot.alias("slot")).mapInArrow(
        _sets(width, bits), f"id {kind}, signature bigint, shingles array<bigint>"
    )
    sets = stored(sets, "sets")
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    enough = (100 + percent) * shared >= percent * (F.size("left") + F.size("right"))
    return pairs.join(one, "a").join(two, "b").where(enough).select("a", "b"), sets


def _count_open(percent: int):
    """Compare loose sets with the sets of one tile wherever their overlaps with the leader leave it open.

    Returns how many texts each set is found to be linked with. A link of two
    loose sets is counted for the first only, as the other finds it too.
    """

    def run(table: pa.Table) -> pa.Table:
        signatures, sizes, copies, common, surplus = (table[c].to_numpy() for c in ("signature", "n_shingles", "copies", "common", "surplus"))
        needed, asks = table["needed"][0].as_py(), table["asks"].to_numpy()
        low, high = np.flatnonzero(asks), np.flatnonzero(~asks)
        both = sizes[low][:, None] + sizes[high]
        own = sizes - common
        most = np.minimum(common[low][:, None], common[high]) + np.minimum(own[low][:, None], own[high])
        still = (surplus[low][:, None] + surplus[high] < needed) & ((100 + percent) * most >= percent * both)
        still &= (signatures[low][:, None] != signatures[high]) | (sizes[low][:, None] != sizes[high])
        values = table["shingles"].combine_chunks().flatten().to_numpy()
        in_question = np.zeros(len(sizes), bool)
        in_question[low], in_question[high] = still.any(axis=1), still.any(axis=0)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        owner, values = owner[in_question[owner]], values[in_question[owner]]
        _, column, seen = np.unique(values, return_inverse=True, return_counts=True)
        # A shingle of one set alone is in no overlap.
        several = seen > 1
        owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros(still.shape, np.float32)
        for start in range(0, int(several.sum()), COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            has = np.zeros((len(sizes), min(COLUMNS, int(several.sum()) - start)), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            shared += has[low] @ has[high].T
        linked = still & ((100 + percent) * shared.astype(np.int64) >= percent * both)
        found = np.zeros(len(sizes), np.int64)
        found[low] = linked @ copies[high]
        found[high] = np.where(2 * surplus[high] < needed, 0, copies[low] @ linked)
        return pa.table({"n_shingles": sizes, "signature": signatures, "near": found})

    return run


def _near_texts(member: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """For every set with links, how many texts have a different set that overlaps enough.

    With ``common`` shingles of a set also in its group's leader L, two sets
    share at least common + common' - |L|. That makes them linked if their
    ``surplus`` adds up to ``needed``, so such links are counted by rank.
    """
    most = 100 + percent
    tiles = F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int")
    groups = member.groupBy("component").agg(F.count("*").alias("n_sets"), tiles.alias("tiles")).where("n_sets > 1").drop("n_sets")
    known = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").count()
    one_each = sets.groupBy(F.size("shingles").cast("bigint").alias("n_shingles"), "signature").agg(F.first("shingles").alias("shingles"))
    placed = stored(
        one_each.join(
            member.join(groups, "component").join(known, "id", "left").drop("id").withColumn("tile", F.pmod(F.xxhash64("signature"), "tiles").cast("int")),
            ["n_shingles", "signature"],
        ),
        "groups",
    )
    leader = placed.groupBy("component").agg(F.max(F.struct("count", "n_shingles", "signature")).alias("lead"))
    leaders = (
        leader.select("lead.n_shingles", "lead.signature")
        .join(placed, ["n_shingles", "signature"])
        .select("component", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), F.col("shingles").alias("leading"))
    )
    seen = stored(
        placed.join(leaders, ["component", "tile"])
        .withColumn("common", F.size(F.array_intersect("shingles", "leading")).cast("bigint"))
        .withColumn("surplus", most * F.col("common") - percent * F.col("n_shingles"))
        .withColumn("needed", most * F.size("leading").cast("bigint"))
        .drop("leading", "count"),
        "compared",
    )

    ranked = (
        seen.select("component", "tiles", F.explode(F.array(
            F.struct(F.col("surplus").alias("value"), "copies"), F.struct((F.col("needed") - F.col("surplus")).alias("value"), F.lit(0).cast("bigint").alias("copies"))
        )).alias("at"))
        .groupBy("component", "tiles", "at.value").agg(F.sum("at.copies").alias("copies"))
        .withColumn("reached", F.sum("copies").over(Window.partitionBy("component").orderBy(F.desc("value"))))
        .select("component", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "value", "reached")
    )
    itself = F.when(2 * F.col("surplus") >= F.col("needed"), F.col("copies")).otherwise(0)
    by_rank = (
        seen.drop("shingles").withColumn("value", F.col("needed") - F.col("surplus"))
        .join(ranked, ["component", "tile", "value"])
        .select("n_shingles", "signature", (F.col("reached") - itself).alias("near"))
    )

    loose = F.col("asks") & (2 * F.col("surplus") < F.col("needed"))
    far = seen.where("2 * surplus < needed").groupBy("component").agg(tiles.alias("rows"), F.min("surplus").alias("least"), F.first("tiles").alias("tiles"))
    dealt = (
        seen.join(far.select("component", "rows", "least", F.explode(F.expr("sequence(0, tiles - 1)")).alias("tile")), ["component", "tile"])
        .where("surplus + least < needed")
        .withColumn("asks", F.explode(F.array(F.lit(True), F.lit(False))))
        .where(loose | ~F.col("asks"))
        .withColumn("row", F.pmod(F.xxhash64("signature", F.lit(1)), "rows").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, IF(asks, tiles, rows) - 1)")))
        .withColumn("low", F.when(F.col("asks"), F.col("row")).otherwise(F.col("other")))
        .withColumn("high", F.when(F.col("asks"), F.col("other")).otherwise(F.col("tile")))
        .select("component", "low", "high", "asks", "needed", "surplus", "common", "n_shingles", "signature", "copies", "shingles")
    )
    compared = dealt.groupBy("component", "low", "high").applyInArrow(_count_open(percent), "n_shingles bigint, signature bigint, near bigint")
    return by_rank.union(compared).groupBy("n_shingles", "signature").agg(F.sum("near").alias("near"))


def similar_text_components(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, count_links: bool = False
) -> DataFrame:
    """Group texts that are connected by links of at least ``percent`` Jaccard similarity.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (distinct
    runs of ``width`` words; A to Z count as lower case) and ``component_id``,
    the smallest id reachable over links. A text with fewer words has its
    whole sequence as its only shingle. Null, empty and blank texts have no
    shingles and are linked with nothing, so they keep their own id. Rows
    with a repeated id are all returned; null ids are never a component's id
    unless it has no other. With ``count_links``, ``n_links`` is added: how many
    other rows a text is linked with, copies included. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = stored(
        texts.mapInArrow(
            _describe(width), f"id {kind}, n_shingles bigint, signature bigint, spread binary, part int, seen binary"
        ),
        "described",
    )
    per_text = described.where("part IS NULL").select("id", "n_shingles", "signature")
    counted = described.where("part IS NOT NULL").select("part", "seen").repartition("part").mapInArrow(_add_up, "part int, seen binary")
    ranks = np.zeros(COUNTERS, "<u2")
    for part, seen in counted.toLocalIterator():
        ranks[part * ROW_OF_COUNTERS : (part + 1) * ROW_OF_COUNTERS] = np.frombuffer(seen, "<u2")

    postings = texts.select("text").mapInArrow(
        _index(width, percent, ranks), "shingle bigint, signature bigint, n int, position int"
    )
    # Sets whose sizes differ too much for a link are in different blocks or in neighbouring ones.
    block = F.floor(F.log(F.col("n")) / math.log(100 / percent)) if percent < 100 else F.col("n")
    one_list = Window.partitionBy("shingle")
    in_block = Window.partitionBy("shingle", "block").orderBy("position", "n", "signature")
    lists = stored(
        postings.withColumn("block", block)
        .withColumn("first", F.first(F.struct("signature", "n", "position")).over(in_block))
        .withColumn("least", F.min("signature").over(one_list))
        .withColumn("most", F.max("signature").over(one_list))
        .where("least < most")
        .select("shingle", "signature", "n", "position", "first"),
        "lists",
    )

    def room(n1: str, p1: str, n2: str, p2: str):
        return F.expr(f"{100 + percent} * least({n1} - {p1}, {n2} - {p2}) >= {percent} * ({n1} + {n2})")

    classes = stored(
        per_text.where("n_shingles > 0").groupBy("n_shingles", "signature").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes"
    )
    by_signature = classes.select("signature", "id")
    spreads = described.where("spread IS NOT NULL").select("id", "spread", F.col("n_shingles").alias("size"))

    def with_ids(pairs: DataFrame) -> DataFrame:
        """Pairs of text ids instead of signatures, without those that cannot be similar."""
        named = (
            pairs.join(by_signature.toDF("a", "id_a"), "a")
            .join(by_signature.toDF("b", "id_b"), "b")
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
            .distinct()
        )
        close = _may_overlap(percent)("spread_a", "spread_b", F.col("size_a") + F.col("size_b"))
        return (
            named.join(spreads.toDF("a", "spread_a", "size_a"), "a")
            .join(spreads.toDF("b", "spread_b", "size_b"), "b")
            .where(close)
            .select("a", "b")
        )

    to_first = stored(
        with_ids(
            lists.where("signature <> first.signature")
            .where(room("n", "position", "first.n", "first.position"))
            .select(F.col("first.signature").alias("a"), F.col("signature").alias("b"))
            .distinct()
        ),
        "pairs",
    )
    links, sets = _linked(texts, to_first, width, percent)
    links = stored(links, "links")
    found = connected_components(links)

    grouped = by_signature.join(found, "id", "left").select(
        "signature", F.coalesce("component", "id").alias("component")
    )
    apart = (
        lists.select("shingle", "signature", "n", "position")
        .join(grouped, "signature")
        .withColumn("least", F.min("component").over(one_list))
        .withColumn("most", F.max("component").over(one_list))
        .where("least < most")
        .drop("least", "most")
    )
    apart = stored(apart, "apart")
    x, y = apart.alias("x"), apart.alias("y")
    across = (
        x.join(y, F.expr("x.shingle = y.shingle AND x.signature < y.signature AND x.component <> y.component"))
        .where(room("x.n", "x.position", "y.n", "y.position"))
        .select(F.col("x.signature").alias("a"), F.col("y.signature").alias("b"))
        .distinct()
    )
    rest = stored(with_ids(across).join(to_first, ["a", "b"], "left_anti"), "pairs")
    more_links, more_sets = _linked(texts, rest, width, percent)
    links = stored(links.union(more_links), "links")
    components = connected_components(links)

    member = classes.join(components, "id", "left").select(
        "id", "n_shingles", "signature", "copies", F.coalesce("component", "id").alias("component")
    )
    result = [F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")]
    if count_links:
        member = stored(member, "members")
        near = _near_texts(member, sets.union(more_sets), links, percent)
        member = member.join(near, ["n_shingles", "signature"], "left")
        result.append(F.coalesce(F.col("copies") - 1 + F.coalesce("near", F.lit(0)), F.lit(0)).alias("n_links"))
    return per_text.join(member.drop("id"), ["n_shingles", "signature"], "left").select(*result)
