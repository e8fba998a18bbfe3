"""Unigram token counting without materializing the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word. The Viterbi recurrence tracks the
best score and that path's piece count at each position, so no backtracking is needed.
"""

import re
from array import array
from collections.abc import Callable
from functools import cached_property
from heapq import merge
from math import inf, log
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from paintflow.llm.batches import map_texts
from paintflow.llm.encoders import PIECE_FILE, read_vocabulary

# SentencePiece scores an unknown character this much below its rarest piece.
_UNKNOWN_PENALTY = 10.0
# SentencePiece also resets the best score to 0 once its magnitude exceeds this.
_MAX_SCORE = 100_000.0
# Rank-derived scores are multiples of this, so that their sums are exact in single precision.
_SCORE_STEP = 1 / 16
_REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32
_MAX_PLAIN_WORD_LENGTH = 256
_WORD_RE = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_RE = re.compile("[^▁]▁")
# Splitting off full stops, commas and line feeds leaves far fewer distinct words.
_BARE_WORD_RE = re.compile(r"▁*[^▁\n.,]++(?<=[a-z])|▁*[^▁\n]+|▁+|\n")
_CROSS_BARE_WORD_RE = re.compile(r"[a-z][.,]|.\n|\n.", re.DOTALL)


class UnigramCounter:
    """Counts the tokens that SentencePiece's unigram encoder produces for a given model file.

    Follows SentencePiece's rules: the model's normalisation is applied, scores are stored in single
    precision, and ties go to the path with the longer last piece. An unknown character counts as
    its bytes if the vocabulary has byte fallback; otherwise a run of unknowns counts as one piece.
    Rounding error accumulates along a text and decides near ties, so a text is counted word by word
    only if all score sums are exact.

    A byte-pair encoding model stores ranks instead of log probabilities. These are converted using
    Zipf's law, so the counts only approximate those of the model's own encoder.
    """

    def __init__(self, model: bytes):
        self._model = model

    def __reduce__(self) -> tuple:
        return UnigramCounter, (self._model,)

    def count(self, texts: list[str]) -> list[int]:
        normalize = self._processor.normalize
        split = self._split
        count_word = self._remembered
        return [sum(map(count_word, split(normalize(text)))) for text in texts]

    @cached_property
    def scores(self) -> dict[str, float]:
        """The log probability of each piece that can match text."""
        model = self._processor
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        # Tell log probabilities from ranks: they are never nearly as low as the last piece's rank.
        if min(scores.values()) > -max(len(scores) / 2, 100):
            return scores
        total = sum(1 / rank for rank in range(1, len(scores) + 1))
        return {
            piece: -round(log(rank * total) / _SCORE_STEP) * _SCORE_STEP
            for rank, piece in enumerate(scores, 1)
        }

    def _count_word(self, word: str) -> int:
        """Count the pieces in the highest-scoring segmentation of a word.

        Matches are ordered by end position, then longest first, and the first match wins a tie.
        Storing a score rounds it, so a candidate wins only if it is still higher after rounding.
        """
        best = array("f", [0.0] + [-inf] * len(word))
        counts = [0] * (len(word) + 1)
        if len(word) > _MAX_PLAIN_WORD_LENGTH or not self._alphabet.issuperset(word):
            return self._count_any(word, best, counts)
        for last, (length, score) in self._automaton.iter(word):
            end = last + 1
            candidate = best[end - length] + score
            prev_best = best[end]
            if candidate > prev_best:
                best[end] = candidate
                if best[end] > prev_best:
                    counts[end] = counts[end - length] + 1
        return counts[-1]

    def _count_any(self, word: str, best: array, counts: list[int]) -> int:
        """Slow path of ``_count_word`` that handles unknown characters and score resets."""
        unknown_chars = set(word) - self._alphabet
        unknown_matches = (
            (i, (1, None)) for i, char in enumerate(word) if char in unknown_chars
        )
        ends_unknown = [False] * len(counts)
        frontier = 0
        reset_pos = 0
        offset = 0.0
        for last, (length, score) in merge(
            self._automaton.iter(word), unknown_matches, key=itemgetter(0)
        ):
            start = last + 1 - length
            end = last + 1
            is_unknown = score is None
            if end > frontier:
                if abs(best[frontier]) > _MAX_SCORE:
                    reset_pos, offset, best[frontier] = frontier, best[frontier], 0.0
                frontier, pending_offset = end, offset
            if pending_offset and start >= reset_pos:
                best[end], pending_offset = best[end] - pending_offset, 0.0
            prev_best = best[end]
            best[end] = max(
                prev_best, best[start] + (self._unknown_score if is_unknown else score)
            )
            if best[end] > prev_best:
                if is_unknown and self._has_bytes:
                    added = len(word[last].encode())
                else:
                    added = 0 if is_unknown and ends_unknown[start] else 1
                counts[end], ends_unknown[end] = counts[start] + added, is_unknown
        return counts[-1]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        """A function that splits text into words, unless a piece or unknown run could span them."""
        is_exact = all(
            (score / _SCORE_STEP).is_integer() for score in self.scores.values()
        )
        if (
            not is_exact
            or "▁" not in self.scores
            or any(map(_CROSS_WORD_RE.search, self.scores))
        ):
            return lambda text: [text]
        if self._has_bytes and not any(map(_CROSS_BARE_WORD_RE.search, self.scores)):
            return _BARE_WORD_RE.findall
        return _WORD_RE.findall

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return _WordCountCache(self._count_word).__getitem__

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return array("f", [min(self.scores.values()) - _UNKNOWN_PENALTY])[0]

    @cached_property
    def _has_bytes(self) -> bool:
        return any(map(self._processor.is_byte, range(len(self._processor))))


class _WordCountCache(dict):
    """Cache of token counts for short words, cleared when full."""

    def __init__(self, count_word: Callable[[str], int]):
        self._count_word = count_word

    def __missing__(self, word: str) -> int:
        count = self._count_word(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add an ``n_tokens`` column using ``UnigramCounter``, excluding BOS and EOS tokens.

    ``model_path`` is a SentencePiece file on the submitting host and defaults to ``PIECE_FILE`` in
    ``TOKENIZER_DIR``. Rows are counted independently; a null or empty text has 0 tokens.
    """
    counter = UnigramCounter(read_vocabulary(model_path, PIECE_FILE))
    counts = map_texts(docs.sparkSession, UnigramCounter.count, counter, pa.int64())
    return docs.withColumn("n_tokens", counts)
