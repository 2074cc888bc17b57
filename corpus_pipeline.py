"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept and returns the
documents it keeps, with the same columns; the last one returns the packed
pieces. ``run`` writes each stage's result to the shared folder and reads it
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import benchmark_overlap
from shelfwise.llm.jaccard_join import similar_text_components
from shelfwise.llm.language import UNDETERMINED, fit_language_model, identify_language
from shelfwise.llm.packing import pack_sequences
from shelfwise.llm.secrets import find_secrets
from shelfwise.llm.stored import stored


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that tells rows apart: a hash of id and text, as ids may be null or repeated."""
    row = _unused(docs, "_row")
    return docs.withColumn(row, F.xxhash64("doc_id", "text")), row


def identify_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Set ``lang`` to the language each text is written in; texts in none are dropped.

    Languages are learned from the documents that name theirs. If none does,
    all texts with letters are kept and ``lang`` stays as it is.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows, row = _with_row(docs)
    new = _unused(docs, "_new_lang")
    found = identify_language(rows, model, id_col=row).where(F.col("lang_pred") != UNDETERMINED)
    known = found.groupBy(row).agg(F.min("lang_pred").alias(new))
    return rows.join(known, row).withColumn("lang", F.col(new)).drop(row, new)


def drop_similar(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates; any id goes before none."""
    rows, row = _with_row(docs)
    groups = similar_text_components(rows, id_col=row).select(row, "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = rows.select("doc_id", row).join(groups, row).groupBy("component_id").agg(first.alias(row))
    return rows.join(kept.select(row), row, "left_semi").dropDuplicates([row]).drop(row)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    items = spark.read.parquet(f"{location}/benchmark.parquet")
    rows, row = _with_row(docs)
    clean = benchmark_overlap(rows, items, id_col=row).where("n_hit = 0")
    return rows.join(clean.select(row).distinct(), row, "left_semi").drop(row)


def blank_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep every document, with its secrets blanked out."""
    spans = _unused(docs, "_secrets")
    cleaned = find_secrets(docs, into=spans, clean="text").drop(spans)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_similar),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a location; returns the packed pieces."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name)
    return docs
