"""Dense traits of a text that the toxicity and quality models learn from."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of bytes: 0 other, 1 capital, 2 digit, 3 sentence mark, 4 symbol, 5 blank, 6 line end.
_KIND = np.zeros(256, np.uint8)
for _kind, _chars in enumerate(["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()-", "#*$%&|<>@=+_~^/\\{}[]", " \t\r", "\n"], 1):
    _KIND[[ord(c) for c in _chars]] = _kind

LETTERS = re.compile(r"[^\W\d_]+")


def byte_kinds(text: str) -> np.ndarray:
    """How many bytes of each kind the text has."""
    return np.bincount(_KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=7)


def with_traits(docs: DataFrame, id_cols: list[str], text_col: str, traits: Callable[[str], list[float]], score: Callable | None = None) -> DataFrame:
    """Every text's traits as ``array<double>``, or what ``score`` makes of a matrix of them."""
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in id_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [traits(text.as_py() or "") for text in batch.column(len(id_cols))]
            out = pa.array(score(np.array(rows)) if score and rows else rows, pa.float64() if score else pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns[: len(id_cols)], out], names=[*id_cols, "score" if score else "traits"])

    name, kind = ("score", "double") if score else ("traits", "array<double>")
    return docs.select(*(F.col(c) for c in id_cols), F.col(text_col)).mapInArrow(run, f"{kinds}, {name} {kind}")
