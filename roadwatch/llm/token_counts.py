"""Token counts under a unigram tokenizer, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text; dynamic
programming over the ends of pieces keeps the best score and the number of
pieces on its path.  Ties go to the longer last piece, and a character that no
piece covers alone costs ten less than the worst piece, as unigram tokenizers
do, so the counts are theirs exactly.

Pieces never run across the start of a word, so words are counted on their own
and each task remembers the words it has seen.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 600_000  # per task, in each of two generations


def read_pieces(model_file: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces with scores from a SentencePiece file, and whether unknown
    characters become bytes.  Control, unknown and byte pieces never match."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in plain], any(map(model.is_byte, ids))


class PieceCounter:
    """Best score and number of pieces of a text."""

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        if any(SPACE in p.lstrip(SPACE) for p, _ in pieces):
            self.split = re.compile(r"(?s).+")
        elif any("\n" in p for p, _ in pieces):
            self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:  # no piece holds a line break either
            self.split = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        self.seen: dict[str, tuple[float, int]] = {}
        self.seen_before: dict[str, tuple[float, int]] = {}

    def count_part(self, part: str) -> tuple[float, int]:
        if not self.single.issuperset(part):
            return self.count_with_unknown(part)
        best, count = [0.0] + [-math.inf] * len(part), [0] * (len(part) + 1)
        for end, (length, score) in self.matches.iter(part):  # longest first for each end
            start = end + 1 - length
            if best[start] + score > best[end + 1]:
                best[end + 1], count[end + 1] = best[start] + score, count[start] + 1
        return best[-1], count[-1]

    def count_with_unknown(self, part: str) -> tuple[float, int]:
        ends: list[list[tuple[int, float]]] = [[] for _ in part]
        for end, match in self.matches.iter(part):
            ends[end].append(match)
        best, count, open_unknown = [0.0], [0], [False]
        for end, char in enumerate(part):
            top, pieces, unknown = None, 0, False
            for length, score in ends[end]:
                start = end + 1 - length
                if top is None or best[start] + score > top:
                    top, pieces = best[start] + score, count[start] + 1
            if char not in self.single and (top is None or best[end] + self.unknown > top):
                top, unknown = best[end] + self.unknown, True
                # Neighbouring unknown characters form one piece unless they
                # are spelled out in bytes.
                pieces = count[end] + (len(char.encode()) if self.byte_fallback else not open_unknown[end])
            best.append(top)
            count.append(pieces)
            open_unknown.append(unknown)
        return best[-1], count[-1]

    def count(self, text: str | None) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        parts = self.split.findall(SPACE + text.replace(" ", SPACE))
        found = list(map(self.seen.get, parts))
        if None in found:
            found = [f or self.remembered(part) for f, part in zip(found, parts)]
        return sum(f[0] for f in found), sum(f[1] for f in found)

    def remembered(self, part: str) -> tuple[float, int]:
        """The count of a part; frequent words outlive a full memory."""
        if part in self.seen:
            return self.seen[part]
        found = self.seen_before.get(part) or self.count_part(part)
        if len(self.seen) >= REMEMBERED_WORDS:
            self.seen, self.seen_before = {}, self.seen
        if len(part) <= 64:
            self.seen[part] = found
        return found


_counters: dict[str, PieceCounter] = {}


def worker_counter(name: str, vocabulary: tuple) -> PieceCounter:
    """The counter of this Python worker, kept from task to task for the words
    it remembers."""
    if name not in _counters:
        _counters.clear()
        _counters[name] = PieceCounter(*vocabulary)
    return _counters[name]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the ``score`` of the best segmentation.

    Null and empty texts have no tokens.  Rows are independent; an empty table
    gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = worker_counter(model_file, vocabulary.value)
        for texts in batches:
            rows = [counter.count(t) for t in texts]
            yield pd.DataFrame({"score": [r[0] for r in rows], "n_tokens": [r[1] for r in rows]})

    counted = F.pandas_udf(count, "score double, n_tokens bigint")
    return docs.select("doc_id", counted("text").alias("c")).select("doc_id", "c.n_tokens", "c.score")


def default_model_file() -> str:
    """The byte-fallback vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
