"""Counting tokens under a unigram vocabulary without building them.

The best segmentation of a text is the one whose pieces have the largest sum
of scores. An Aho-Corasick automaton lists every vocabulary piece that ends at
each character; going through the text once, only the best score and its
number of pieces are carried. No piece continues past the end of a word, so
words are solved one by one and each different word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

#: Stands for a blank in the vocabulary.
BLANK = "▁"

#: How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0

#: Words whose counts a task remembers at a time.
REMEMBERED = 1_000_000


class PieceCounter(dict):
    """Number of pieces of each word (with the blanks before it) in the best segmentation.

    Between equal scores the segmentation whose last piece starts earliest
    wins, as in the tokenizer itself. A character outside the vocabulary
    counts as one piece for each of its UTF-8 bytes.
    """

    _WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.whole = any(BLANK in piece.lstrip(BLANK) for piece, _ in pieces)

    @classmethod
    def load(cls, vocabulary_file: str | None) -> PieceCounter:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        usable = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in usable])

    def __missing__(self, word: str) -> int:
        steps = list(self.automaton.iter(word))
        if not self.single.issuperset(word):
            # An unknown character is a step of its own, after all pieces with the same end.
            steps += [(i, (1, self.unknown, len(c.encode("utf-8", "replace")))) for i, c in enumerate(word) if c not in self.single]
            steps.sort(key=lambda step: (step[0], -step[1][0]))
        best, count = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        # Pieces with one end come from the longest on, so a tie keeps the earliest start.
        for end, (length, score, pieces) in steps:
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[end + 1 - length] + pieces
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count[-1]
        return count[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        marked = BLANK + text.replace(" ", BLANK)
        return self[marked] if self.whole else sum(map(self.__getitem__, self._WORDS.findall(marked)))


def count_tokens(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", vocabulary_file: str | None = None) -> DataFrame:
    """Number of unigram tokens of every whole text.

    Returns one row per row of ``docs``: ``id_col`` and ``n_tokens``. Null and
    empty texts have none. ``vocabulary_file`` is a SentencePiece model that
    every executor can open; without it, tasks take ``piece_bpe_32k.model``
    from the folder in ``TOKENIZER_DIR``. Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter.load(vocabulary_file)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], names=[id_col, "n_tokens"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, n_tokens bigint")
