"""Runnable jobs ``(spark, location)`` over the corpus tables of a location.

``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)`` and ``pages(page_id, url, html)`` lie there as
Parquet. Models learn from one part of the labelled documents and mark the
rest as ``held_out``, so that their accuracy can be measured on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import benchmark_overlap
from .jaccard_join import similar_text_components
from .language import fit_language_model, identify_language
from .packing import pack_sequences
from .quality_model import score_quality
from .quality_rules import judge_quality
from .secrets import KNOWN, find_secrets, span_text
from .simhash import near_duplicate_groups
from .token_counts import count_tokens
from .tokenizer_alignment import align_tokenizers, with_agreement
from .toxicity import score_toxicity
from .url_filter import Rule, filter_urls

#: Address policy of the crawl.
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document; a fifth of them is kept from learning."""
    docs = _table(spark, location, "documents")
    held = _fold(5) == 0
    model = fit_language_model(docs.where(~held))
    return identify_language(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def secrets_in_documents(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and where all of them are."""
    found = find_secrets(_table(spark, location, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KNOWN), F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Which crawled pages the address policy blocks, under whatever name."""
    return filter_urls(_table(spark, location, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents connected by 80 percent or more of shared five-word shingles, and each one's number of links."""
    return similar_text_components(_table(spark, location, "documents"), count_links=True)


def toxicity_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is kept from learning."""
    docs, held = _table(spark, location, "documents").select("doc_id", "text"), _fold(5) == 0
    scored = score_toxicity(docs, _table(spark, location, "labels").where(~held))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokens_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(_table(spark, location, "documents"))


def quality_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is kept from learning."""
    docs, held = _table(spark, location, "documents").select("doc_id", "text"), _fold(4) == 2
    scored = score_quality(docs, _table(spark, location, "labels").where(~held))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Documents that fail fixed rules or are outliers within their language and source."""
    return judge_quality(_table(spark, location, "documents"))


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Documents that repeat ten or more words in a row of a benchmark item."""
    found = benchmark_overlap(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048 tokens."""
    return pack_sequences(_table(spark, location, "documents"), keep_ids=False)


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual that is in all of them."""
    aligned = align_tokenizers(_table(spark, location, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = with_agreement(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_by_fingerprint(spark: SparkSession, location: str) -> DataFrame:
    """SimHash of every document, and the groups of near duplicates that it shows."""
    return near_duplicate_groups(_table(spark, location, "documents"))
