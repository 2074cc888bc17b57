"""Quality scores from a generalised additive model with pairwise interactions.

The score is a sum of lookups: one table per trait of the text, and one per
pair of traits that matter together. The tables are learned by cyclic
boosting: each trait in turn gets a shallow tree fitted to what is still
unexplained, which is added to its table a little at a time.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .traits import byte_kinds, with_traits

_WORDS = re.compile(r"\S+")


def quality_traits(text: str) -> list[float]:
    words = _WORDS.findall(text)
    kinds = byte_kinds(text)
    size, n = max(kinds.sum(), 1), max(len(words), 1)
    lines = [x for x in text.split("\n") if x]
    same = sum(map(str.__eq__, words, words[1:]))
    return [
        float(np.log1p(len(words))),
        (size - kinds[5] - kinds[6]) / n,
        kinds[1] / size,
        kinds[2] / size,
        kinds[3] / size,
        kinds[4] / size,
        len(set(words)) / n**0.8,
        same / n,
        len(words) / max(len(lines), 1),
        1 - len(set(lines)) / max(len(lines), 1),
        float(np.log1p(text.count("|"))),
        text.count("!") / n,
    ]


def _leaves(gain: np.ndarray, weight: np.ndarray, depth: int, out: np.ndarray, first: int = 0) -> None:
    """Fit a tree of ``depth`` to summed gradients per bin; every bin gets its leaf's value."""
    if depth and len(gain) > 1:
        g, h = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
        total, mass = gain.sum(), weight.sum()
        better = g**2 / (h + 1) + (total - g) ** 2 / (mass - h + 1) - total**2 / (mass + 1)
        cut = int(np.argmax(better)) + 1
        if better[cut - 1] > 1e-6:
            _leaves(gain[:cut], weight[:cut], depth - 1, out, first)
            _leaves(gain[cut:], weight[cut:], depth - 1, out, first + cut)
            return
    out[first : first + len(gain)] = gain.sum() / (weight.sum() + 1)


class AdditiveModel:
    """Tables over binned traits, and over pairs of coarser bins."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, *, bins: int = 32, coarse: int = 8, pairs: int = 6, rounds: int = 60, rate: float = 0.15):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        self.coarse = [np.unique(np.quantile(c, np.linspace(0, 1, coarse + 1)[1:-1])) for c in x.T]
        self.width = coarse
        weight = weight / weight.mean()
        share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        places, total = self._places(x), np.full(len(y), self.base)
        for _ in range(rounds):
            for table, at in zip(self.tables, places):
                total += self._boost(table, at, y, weight, total, 2, rate)
        found = {}
        for a, b in combinations(range(x.shape[1]), 2):
            gain, mass = self._sums(self._cell(x, a, b), y, weight, total, coarse * coarse)
            found[a, b] = float((gain**2 / (mass + 5)).sum())
        for pair in sorted(found, key=lambda p: (-found[p], p))[:pairs]:
            self.pairs[pair] = np.zeros(coarse * coarse)
        cells = {pair: self._cell(x, *pair) for pair in self.pairs}
        for _ in range(rounds // 2):
            for pair, table in self.pairs.items():
                total += self._boost(table, cells[pair], y, weight, total, 3, rate)

    def _places(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)]

    def _cell(self, x: np.ndarray, a: int, b: int) -> np.ndarray:
        return np.searchsorted(self.coarse[a], x[:, a], "right") * self.width + np.searchsorted(self.coarse[b], x[:, b], "right")

    @staticmethod
    def _sums(at: np.ndarray, y: np.ndarray, weight: np.ndarray, total: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, weight * (y - p), size), np.bincount(at, weight * p * (1 - p), size)

    def _boost(self, table: np.ndarray, at: np.ndarray, y: np.ndarray, weight: np.ndarray, total: np.ndarray, depth: int, rate: float) -> np.ndarray:
        step = np.zeros(len(table))
        _leaves(*self._sums(at, y, weight, total, len(table)), depth, step)
        table += rate * step
        return rate * step[at]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for table, at in zip(self.tables, self._places(x)):
            total += table[at]
        for pair, table in self.pairs.items():
            total += table[self._cell(x, *pair)]
        return 1 / (1 + np.exp(-total))


def score_quality(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = 8000
) -> DataFrame:
    """Score every whole text from 0 to 1; higher is likelier good.

    The model is learned from the texts of at most ``per_label`` ids of each
    label (0 or 1) in ``labels``, which has ``id_col`` and ``label_col``; they
    are weighted to stand for all labelled ones. Returns one row per row of
    ``docs`` with ``id_col`` and ``score``. Null and empty texts are scored as
    texts without words. Without any examples every score is 0.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, per_label)
    sample = with_traits(sample, ["label", "weight"], "text", quality_traits).toArrow().to_pandas()
    if sample.empty:
        return docs.select(F.col(id_col), F.lit(0.0).alias("score"))
    x, y, weight = np.array(sample["traits"].tolist()), sample["label"].to_numpy(np.float64), sample["weight"].to_numpy()
    order = np.lexsort((*x.T, y))
    model = AdditiveModel(x[order], y[order], weight[order])
    return with_traits(docs, [id_col], text_col, quality_traits, model.score)
