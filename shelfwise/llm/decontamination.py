"""Finding passages of benchmark items in a training corpus by winnowing.

The hashes of five consecutive words are taken as a stream, and in every six
neighbours the smallest one is kept. Any ten shared words hold the same six
neighbours on both sides, so both sides keep the same hash: joining the kept
hashes misses no shared span of ten words, while about two in seven hashes are
joined at all. Texts that meet an item this way are then extended to the exact
words that the item covers.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: What separates words: every ASCII character but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _lowered(text: str) -> Column:
    """A to Z as lower case; other capitals stay."""
    return F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)


def _run(array: str, first: int, size: int, *salt: Column) -> Column:
    """Hash of ``size`` neighbours of an array, counted from the row's position ``at``."""
    return F.xxhash64(*salt, *(F.get(array, F.col("at") + k) for k in range(first, first + size)))


def _gram(first: int, size: int) -> Column:
    """A hash of ``size`` neighbouring word hashes that depends on their order."""
    mixed = F.col(f"word{first}")
    for k in range(1, size):
        mixed = mixed.bitwiseXOR(F.shiftleft(F.col(f"word{first + k}"), k))
    return mixed


def _fingerprints(table: DataFrame, gram: int, span: int, short: list[int]) -> DataFrame:
    """Replace ``words`` by one row per position ``at``, with its kept hash (``print``) or null.

    A row with ``at`` -1 comes first and stands for the text itself. Word
    hashes ignore the case of all letters. That can only bring more texts
    together, and the exact comparison that follows tells them apart.

    Everything after the explode is plain column arithmetic, which Spark
    compiles into one loop; array lambdas would take several times as long.
    """
    kept = [c for c in table.columns if c != "words"]
    n = F.size("hashes")
    rows = (
        table.select(*kept, F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("hashes"))
        .select("*", n.cast("bigint").alias("n_words"), F.explode(F.sequence(F.lit(-1), n - 1)).alias("at"))
        .select(
            *kept,
            "n_words",
            "at",
            *(F.get("hashes", F.col("at") + (k - 1)).alias(f"word{k}") for k in range(span + 1)),
            *(_run("hashes", 0, size, F.lit(size)).alias(f"short{size}") for size in short),
        )
    )
    grams = [_gram(k, gram) for k in range(span - gram + 2)]
    fresh = (F.col("at") == 0) | (F.least(*grams[1:]) != F.least(*grams[:-1]))
    winnowed = F.when(F.col("at").between(0, F.col("n_words") - span) & fresh, F.least(*grams[1:]))
    if not short:
        return rows.select(*kept, "at", "n_words", winnowed.alias("print"))
    # A short item is one run of its own length, which winnowing could skip.
    whole = [F.when(F.col("at").between(0, F.col("n_words") - size), F.col(f"short{size}")) for size in short]
    several = rows.select(*kept, "at", "n_words", F.posexplode(F.array(winnowed, *whole)).alias("kind", "print"))
    return several.where("at >= 0 OR kind = 0").drop("kind")


def _runs(table: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace ``words`` by one row per run of each length: its start and two independent hashes."""
    kept = [c for c in table.columns if c != "words"]
    found = []
    for n in lengths:
        starts = F.explode(F.sequence(F.lit(0), F.size("words") - n)).alias("at")
        found.append(
            table.where(F.size("words") >= n)
            .select("*", starts)
            .select(*kept, "at", F.lit(n).alias("length"), _run("words", 0, n).alias("h1"), _run("words", 0, n, F.lit(n)).alias("h2"))
        )
    return reduce(DataFrame.union, found)


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    span: int = 10,
    gram: int = 5,
) -> DataFrame:
    """Which words of each text lie in a run of ``span`` words that a benchmark item has too.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``n_hit``
    (words inside any shared run) and ``items`` (ids of the items met, as
    sorted text). An item with fewer than ``span`` words counts as one run of
    its own length. Null and empty texts and items have no words and meet
    nothing; items without an id are named by an empty text. Rows with null
    or repeated ids are judged one by one. Other columns are not read.
    """
    tests = stored(
        items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
        .select("item", _words(_lowered("text")).alias("words"))
        .where(F.size("words") > 0)
        .distinct(),
        "items",
    )
    short = sorted(r[0] for r in tests.where(F.size("words") < span).select(F.size("words")).distinct().collect())
    wanted = stored(
        _fingerprints(tests.select("words"), gram, span, short)
        .where("print IS NOT NULL")
        .select("print", F.lit(True).alias("met"))
        .distinct(),
        "wanted",
    )

    # Rows are known by a hash of id and text, as ids may be null or repeated.
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    source = source.withColumn("row", F.xxhash64("id", "text"))
    prints = _fingerprints(source.select("id", "row", _words(F.col("text")).alias("words")), gram, span, short)
    scanned = stored(prints.join(wanted, "print", "left").where("at = -1 OR met").select("id", "row", "at", "n_words"), "scanned")

    near = source.join(scanned.where("at >= 0").select("row").distinct(), "row", "left_semi")
    near = near.select("row", _words(_lowered("text")).alias("words"))
    exact = [span, *short]
    asked = _runs(tests.withColumn("size", F.size("words")), exact).where((F.col("length") == span) | (F.col("size") == F.col("length")))
    asked = stored(asked.select("item", "length", "h1", "h2").distinct(), "runs")
    hits = (
        _runs(near, exact)
        .join(asked, ["h1", "h2", "length"])
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct(F.col("at").alias("start"), "length"))).alias("runs"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    # Runs are sorted by their start, so each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda at, run: F.struct(
            (at["hit"] + F.greatest(F.lit(0), run["start"] + run["length"] - F.greatest(at["end"], run["start"]))).alias("hit"),
            F.greatest(at["end"], run["start"] + run["length"]).alias("end"),
        ),
        lambda at: at["hit"],
    )
    texts = scanned.where("at = -1").select("id", "row", "n_words")
    return texts.join(hits.select("row", covered.alias("n_hit"), "items"), "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
