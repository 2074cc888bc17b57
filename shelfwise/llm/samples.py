"""Bounded samples of labelled documents, drawn without moving any text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """The texts of at most ``most`` ids with label 0 and as many with label 1, as ``text, label, weight``.

    The ids are drawn from ``labels`` alone, in the order of a hash, and sent
    to the scan of ``docs`` (``2 * most`` rows at most). ``weight`` is how many
    labelled ids each one stands for, so both labels keep their share of the
    whole table. Null ids, labels and texts are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL")
    size = {r["label"]: r["count"] for r in known.where("label IN (0, 1)").groupBy("label").count().collect()}
    drawn = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("id", F.lit(17)), "id").limit(most)
        .withColumn("weight", F.lit(max(size.get(label, 0) / most, 1.0)))
        for label in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    return texts.join(F.broadcast(reduce(DataFrame.union, drawn)), "id").select("text", "label", "weight")
