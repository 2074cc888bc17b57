"""Language identification in two steps: the family first, then the language within it.

Every decision is taken by linear support vector machines that each tell one
class from one other, over the frequencies of hashed three-byte sequences of
the whole text. Closely related languages are only ever compared with each
other, so their machines learn what sets them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored
from .words import text_bytes

#: Families of common languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    **dict.fromkeys(["en", "de", "nl", "sv", "da", "no", "is"], "germanic"),
    **dict.fromkeys(["fr", "es", "it", "pt", "ro", "ca", "gl"], "romance"),
    **dict.fromkeys(["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"], "slavic"),
}

#: Slots for hashed three-byte sequences.
SLOTS = 1024

UNDETERMINED = "und"

#: Languages whose shares every task may hold.
MOST_LANGUAGES = 10_000

_LOWER = np.arange(256, dtype=np.int32)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _profiles(column: pa.Array) -> Iterator[np.ndarray]:
    """Frequencies of hashed three-byte sequences, one vector for each text."""
    raw, bounds = text_bytes(column)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        codes = _LOWER[np.concatenate(([32], raw[start:end], [32]))]
        slots = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) % SLOTS
        yield np.bincount(slots, minlength=SLOTS) / max(len(slots), 1)


def _separate(x: np.ndarray, y: np.ndarray, rounds: int = 100, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    balance = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    curvature = 2 * np.linalg.norm((x * balance[:, None]).T @ x, 2) + 2 * penalty
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead - (2 * penalty * ahead - 2 * x.T @ (balance * y * short)) / curvature
        weights, ahead = step, step + k / (k + 3) * (step - weights)
    return weights


class LanguageModel:
    """One-versus-one machines between families, and between the languages of each family."""

    def __init__(self, profiles: np.ndarray, languages: list[str], families: dict[str, str]):
        self.members: dict[str, list[str]] = {}
        for lang in sorted(set(languages)):
            self.members.setdefault(families.get(lang, lang), []).append(lang)
        self.spread = np.sqrt(profiles.mean(axis=0)) + 1e-3
        scaled = profiles / self.spread
        langs = np.array(languages, dtype=object)
        kin = np.array([families.get(lang, lang) for lang in languages], dtype=object)
        self.machines = {
            pair: _separate(scaled[np.isin(labels, pair)], np.where(labels[np.isin(labels, pair)] == pair[0], 1, -1).astype(np.float32))
            for labels, groups in ((kin, [list(self.members)]), (langs, list(self.members.values())))
            for group in groups
            for pair in combinations(group, 2)
        }

    def _choose(self, scaled: np.ndarray, classes: list[str]) -> tuple[str, float]:
        """The class with the largest summed margin, and how surely it beats its closest rival."""
        if len(classes) == 1:
            return classes[0], 1.0
        total, margins = dict.fromkeys(classes, 0.0), {}
        for a, b in combinations(classes, 2):
            machine = self.machines[a, b]
            margin = float(np.clip(scaled @ machine[:-1] + machine[-1], -3, 3))
            total[a] += margin
            total[b] -= margin
            margins[a, b], margins[b, a] = margin, -margin
        best = max(classes, key=lambda c: (total[c], c))
        return best, 1 / (1 + np.exp(-3 * min(margins[best, c] for c in classes if c != best)))

    def predict(self, profile: np.ndarray) -> tuple[str, float]:
        scaled = profile / self.spread
        family, sure = self._choose(scaled, list(self.members))
        language, surely = self._choose(scaled, self.members[family])
        return language, float(sure * surely)


def _shares(rows: DataFrame, most: int) -> DataFrame:
    """Per language the share of its rows that gives ``most`` of them; sent to every task if the languages are few."""
    share = stored(rows.groupBy("lang").agg((F.lit(float(most)) / F.count("*")).alias("share")), "shares")
    return F.broadcast(share) if share.count() <= MOST_LANGUAGES else share


def fit_language_model(
    labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 400, families: dict[str, str] = FAMILIES
) -> LanguageModel | None:
    """Learn from about ``per_language`` texts of every language in ``labelled``, picked by a hash of ``id_col`` and text.

    Short runs of words of the same texts are learned from as well, so that
    short texts are told apart too. Rows without text or language are left
    out; without any rows there is no model.
    """
    rows = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(id_col, text_col, F.lit(17)), F.lit(1_000_000)).alias("draw")
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    words = F.split("text", " ")
    middle = F.array_join(F.slice(words, F.floor(F.size(words) / 2).cast("int") + 1, 6), " ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p.astype(np.float32).tobytes() for p in _profiles(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["lang", "profile"])

    picked = rows.join(_shares(rows, per_language), "lang").where("draw < share * 1000000")
    sample = picked.select("lang", F.explode(F.array("text", middle)).alias("text"))
    got = sample.mapInArrow(run, "lang string, profile binary").toArrow().to_pandas().sort_values(["lang", "profile"])
    if got.empty:
        return None
    profiles = np.frombuffer(b"".join(got["profile"]), np.float32).reshape(len(got), SLOTS)
    return LanguageModel(profiles, got["lang"].tolist(), families)


def identify_language(docs: DataFrame, model: LanguageModel | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per row of ``docs``: ``id_col``, ``lang_pred`` and
    ``score`` (0 to 1). Null texts and texts without any letter are
    ``und`` with score 0, and so are all texts without a model. Null or
    repeated ids are kept as they are; no other column is read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column(2).to_pylist()
            found = [
                model.predict(profile) if ok and model else (UNDETERMINED, 0.0)
                for ok, profile in zip(lettered, _profiles(batch.column(1)))
            ]
            yield pa.record_batch(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=[id_col, "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    source = docs.select(F.col(id_col), F.col(text_col), lettered)
    return source.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
