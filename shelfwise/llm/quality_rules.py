"""Rejecting texts whose statistics are outliers among texts of their language and source.

Means and covariances are easily spoilt by the very texts to be found. The
minimum-covariance-determinant estimate takes them from the half of a group
that lies closest together: distances are measured, the closest half is kept, both are estimated again from it, and so on. Texts are then judged by
their Mahalanobis distance from that core.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stored import stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Statistics on a scale where ordinary texts are roughly normal, with the least spread taken as real.
VECTOR = {
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.12),
    "symbols": ("ln(1 + 100 * n_symbols / (word_chars + 1))", 0.35),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.5),
    "repeated_words": ("n_repeat_words / (n_words + 1)", 0.1),
}

#: Squared distance beyond which a text is an outlier; a normal text exceeds it once in millions.
CUTOFF = 40.0

#: Median of the squared distance of normal vectors with four statistics.
TYPICAL = 3.357


#: Groups of language and source whose estimates every task may hold (about 200 bytes each).
MOST_GROUPS = 100_000


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add exact counts over every whole text; null counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words inside runs
    of three that occur twice or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [c for c in docs.columns if c != text_col]
    counted = docs.select(
        *kept,
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        (F.size(F.split(text, SYMBOLS)) - 1).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = counted.select(
        *kept,
        "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    run = F.expr(
        "CASE WHEN size(hashes) >= 3 THEN transform(sequence(0, size(hashes) - 3),"
        " i -> shiftrightunsigned(hashes[i] ^ shiftleft(hashes[i + 1], 1) ^ shiftleft(hashes[i + 2], 2), 2)) END"
    )
    runs = hashed.select("*", run.alias("runs")).drop("hashes")
    # Only texts with a repeated run go on: sorted by hash and place, equal runs are neighbours.
    placed = F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("place")))
    again = runs.select("*", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(placed)).alias("sorted")).drop("runs")
    repeated = F.expr(
        "sort_array(transform(filter(sorted, (x, i) -> x.run = get(sorted, i - 1).run OR x.run = get(sorted, i + 1).run), x -> CAST(x.place AS BIGINT)))"
    )
    covered = F.expr(
        "aggregate(places, named_struct('n', 0L, 'end', 0L),"
        " (a, p) -> named_struct('n', a.n + p + 3 - greatest(a.end, p), 'end', p + 3), a -> a.n)"
    )
    return (
        again.select("*", repeated.alias("places"))
        .select("*", F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))
        .drop("sorted", "places")
    )


def _squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance by forward substitution through the Cholesky factor in ``l_i_j``."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{name}")
        for k, y in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{k}") * y
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _estimate(core: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of every group."""
    moments = [F.avg(n).alias(f"mean_{n}") for n in names]
    moments += [F.covar_pop(names[i], names[j]).alias(f"l_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    found = core.groupBy("lang_key", "source_key").agg(*moments)
    for j in range(len(names)):
        squares = sum((F.col(f"l_{j}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        found = found.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(F.col(f"l_{j}_{j}") + floors[j] ** 2 - squares, F.lit(floors[j] ** 2))))
        for i in range(j + 1, len(names)):
            cross = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            found = found.withColumn(f"l_{i}_{j}", (F.col(f"l_{i}_{j}") - cross) / F.col(f"l_{j}_{j}"))
    return found


def _sent(groups: DataFrame) -> DataFrame:
    """A stored table of groups, sent to all tasks if it is small, so that texts of one source stay where they are."""
    return F.broadcast(groups) if groups.count() <= MOST_GROUPS else groups


def judge_quality(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    core_share: float = 0.5,
    steps: int = 3,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Fixed rules first, then outliers among the texts of the same language and source.

    Returns one row per row of ``docs``: ``id_col``, the counts of
    ``text_statistics``, ``base_failed`` (under 50 words, or more than half of
    the words repeated), ``kept`` and ``distance`` (squared; null if ``base_failed``). Null languages and sources form groups of their own. Null and
    empty texts fail the base rules. A group of one text keeps it, as it has
    nothing to differ from. Outliers are found as long as they are fewer than
    ``1 - core_share`` of their group, also when they are copies of each other.
    """
    names, keys = list(VECTOR), ["lang_key", "source_key"]
    source = docs.select(
        F.col(id_col).alias("id"),
        *(F.to_json(F.struct(F.col(c).alias("v"))).alias(k) for c, k in ((lang_col, "lang_key"), (source_col, "source_key"))),
        F.col(text_col).alias("text"),
    )
    failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    counted = stored(
        text_statistics(source).select("*", F.expr(failed).alias("base_failed"), *(F.expr(e).alias(n) for n, (e, _) in VECTOR.items())),
        "statistics",
    )
    floors = [floor for _, floor in VECTOR.values()]
    fit = counted.where("NOT base_failed")

    # Start from the medians, so that no share of outliers below a half moves the first core.
    medians = fit.groupBy(*keys).agg(*(F.percentile_approx(n, 0.5).alias(f"mean_{n}") for n in names))
    start = medians.select("*", *(F.lit(floors[i] if i == j else 0.0).alias(f"l_{i}_{j}") for i in range(len(names)) for j in range(i + 1)))
    estimate = stored(start, "estimate")
    distance = _squared_distance(names)
    # Equal texts are equally far away. Told apart by a millionth, they cannot all enter a core that has room for some.
    apart = 1 + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(1e6 * (1 << 20))
    for _ in range(steps):
        measured = fit.join(_sent(estimate), keys).select(*keys, *names, (distance * apart).alias("distance"))
        limits = stored(measured.groupBy(*keys).agg(F.percentile_approx("distance", core_share).alias("limit")), "limits")
        core = measured.join(_sent(limits), keys).where("distance <= limit")
        estimate = stored(_estimate(core, names, floors), "estimate")
    measured = fit.join(_sent(estimate), keys).select(*keys, distance.alias("distance"))
    # The core is tighter than its group. Its scale is corrected where typical distances come out too large.
    scale = measured.groupBy(*keys).agg(F.greatest(F.percentile_approx("distance", 0.5) / TYPICAL, F.lit(1.0)).alias("scale"))
    judged = counted.join(_sent(stored(estimate.join(scale, keys), "estimate")), keys, "left").withColumn("distance", F.when(~F.col("base_failed"), distance / F.col("scale")))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"), "distance",
    )
