"""Toxicity scores from boosted trees over dense traits of a text.

The traits are how densely a text uses words that mark toxic texts, whether
it addresses its reader close to them, its capitals, its punctuation, and
words disguised by digits or symbols. Isotonic regression then turns the
trees' output into a probability.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .stored import stored
from .traits import LETTERS, byte_kinds, with_traits

#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tus usted ustedes".split())

#: Letters that digits and symbols stand in for.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_HINT = re.compile(r"[0-9@$!*][^\W\d_]")
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")

#: Letters of a word that make its stem.
STEM = 4

#: Words between an address and a marked word that still belong together.
NEAR = 5


class Lexicon:
    """Words and stems that are found many times as often in toxic texts as in others."""

    def __init__(self, words: frozenset[str], stems: frozenset[str]):
        self.words, self.stems = words, stems

    @classmethod
    def learn(cls, examples: DataFrame, ratio: float = 20.0, least: int = 3) -> Lexicon:
        """Compare in how many texts of ``examples(text, label)`` of either label every word and stem is found."""
        words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
        stems = F.array_distinct(F.transform(F.filter("words", lambda w: F.length(w) > STEM), lambda w: F.left(w, F.lit(STEM))))
        size = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
        found = (
            examples.select("label", words.alias("words"))
            .select("label", F.explode(F.concat(
                F.transform("words", lambda w: F.struct(F.lit(False).alias("stem"), w.alias("word"))),
                F.transform(stems, lambda w: F.struct(F.lit(True).alias("stem"), w.alias("word"))),
            )).alias("at"))
            .groupBy("at").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
            .where(F.col("toxic") >= least)
            .where(F.col("toxic") / size.get(1, 1) > ratio * (F.col("other") + 2) / (size.get(0, 0) + 2))
            .select("at.*").collect()
        )
        return cls(*(frozenset(r["word"] for r in found if r["stem"] == stem) for stem in (False, True)))

    def marks(self, word: str) -> bool:
        return word in self.words or (len(word) > STEM and word[:STEM] in self.stems)

    def traits(self, text: str) -> list[float]:
        lowered = text.lower()
        words = LETTERS.findall(lowered)
        marked = [i for i, w in enumerate(words) if w in self.words or w[:STEM] in self.stems and len(w) > STEM]
        addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in marked)
        disguised = _DISGUISED.findall(lowered) if _HINT.search(lowered) else []
        revealed = sum(self.marks(w.translate(DISGUISES)) for w in disguised)
        kinds, n = byte_kinds(text), max(len(words), 1)
        return [
            len(marked) / n,
            float(np.log1p(len(marked))),
            float(len({words[i] for i in marked})),
            addressed / max(len(marked), 1),
            kinds[1] / max(kinds.sum(), 1),
            kinds[3] / max(kinds.sum(), 1),
            text.count("!") / n,
            len(disguised) / n,
            float(revealed),
        ]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_label: int = 6000
) -> DataFrame:
    """Score every whole text from 0 to 1; higher is likelier toxic.

    Learns from the texts of at most ``per_label`` ids of each label (0 or 1)
    in ``labels``, which has ``id_col`` and ``label_col``; they are weighted to
    stand for all labelled ones. Two thirds of them teach the lexicon and the
    trees, the rest the calibration. Returns one row per row of ``docs`` with
    ``id_col`` and ``score``. Null and empty texts are scored as texts without
    words. With examples of one label only (or none) every score is the share
    of toxic examples, or 0.
    """
    sample = stored(
        labelled_sample(docs, labels, id_col, text_col, label_col, per_label).withColumn("teaches", F.pmod(F.xxhash64("text", F.lit(3)), F.lit(3)) > 0), "sample"
    )
    known = {r["label"] for r in sample.where("teaches").select("label").distinct().collect()}
    if len(known) < 2:
        return docs.select(F.col(id_col), F.lit(float(max(known, default=0))).alias("score"))
    lexicon = Lexicon.learn(sample.where("teaches").select("text", "label"))

    examples = stored(with_traits(sample, ["label", "weight", "teaches"], "text", lexicon.traits), "examples")
    examples = examples.withColumn("features", array_to_vector("traits"))
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, stepSize=0.3, seed=7).fit(examples.where("teaches"))

    def margins(table: DataFrame) -> DataFrame:
        return trees.transform(table).withColumn("margin", vector_to_array("probability")[1])

    held = margins(examples.where("NOT teaches"))
    if held.select("label").distinct().count() < 2:
        held = margins(examples)
    curve = IsotonicRegression(labelCol="label", featuresCol="margin", weightCol="weight").fit(held.select("label", "margin", "weight"))
    scored = margins(with_traits(docs, [id_col], text_col, lexicon.traits).withColumn("features", array_to_vector("traits")))
    # Isotonic curves have flat ends; a little of the margin keeps the order of scores within them.
    calibrated = curve.transform(scored.select(id_col, "margin"))
    return calibrated.select(id_col, (0.98 * F.col("prediction") + 0.02 * F.col("margin")).alias("score"))
