"""Span-level language identification.

A word's script narrows the candidates to the languages that use it. Each candidate scores the
word by its character n-grams, and the Viterbi algorithm finds the best label sequence given a
penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.llm.batches import map_texts, distribute_library, iter_text_slices
from paintflow.llm.characters import all_characters, to_code_points
from paintflow.llm.columns import sanitized_text
from paintflow.llm.hashing import is_run_start, segment_ids
from paintflow.llm.viterbi import best_switching_paths

UNDETERMINED = "und"
# Unicode blocks of the common scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)),
}
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
_NGRAM_ORDERS = 3
# Approximate cell limits for the score matrix of one text slice and for the model, respectively.
_MAX_CELLS = 2**22
MAX_MODEL_CELLS = 2**24
_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class _WordBatch(NamedTuple):
    """Runs of same-script letters. ``grams`` has a row per n-gram order and a column per character."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    text_starts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities per hashed n-gram and language, plus the candidate languages per script."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    candidates: np.ndarray
    switch_penalty: float = 12.0

    def identify(self, texts: list[str]) -> list[tuple]:
        """Return the primary language, its score and the language spans of each text."""
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        words = _extract_words(texts, len(self.gram_scores))
        if not self.languages or not len(words.starts):
            return results
        scores = self._word_scores(words)
        text_indices = segment_ids(words.bounds)
        labels = best_switching_paths(scores, words.bounds, self.switch_penalty)

        first_words = np.flatnonzero(is_run_start(labels) | is_run_start(text_indices))
        last_words = np.append(first_words[1:], len(labels)) - 1
        labels = labels[first_words]
        text_indices = text_indices[first_words]
        span_scores = np.add.reduceat(scores, first_words)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[np.arange(len(first_words)), labels] / likelihoods.sum(
            axis=1
        )
        letter_counts = np.add.reduceat(words.ends - words.starts, first_words)
        weights = (
            letter_counts
            * confidence
            / np.bincount(text_indices, letter_counts)[text_indices]
        )

        text_scores = [{} for _ in texts]
        spans = [[] for _ in texts]
        offsets = words.text_starts[text_indices]
        span_ranges = zip(
            words.starts[first_words] - offsets, words.ends[last_words] - offsets
        )
        for text_idx, label, weight, (start, end) in zip(
            text_indices, labels, weights, span_ranges
        ):
            language = self.languages[label]
            text_scores[text_idx][language] = text_scores[text_idx].get(
                language, 0.0
            ) + float(weight)
            spans[text_idx].append((language, int(start), int(end)))
        for text_idx, lang_scores in enumerate(text_scores):
            if lang_scores:
                best_lang = max(lang_scores, key=lang_scores.get)
                results[text_idx] = (
                    best_lang,
                    min(lang_scores[best_lang], 1.0),
                    spans[text_idx],
                )
        return results

    def _word_scores(self, words: _WordBatch) -> np.ndarray:
        """Score each word against each language.

        Scores are clipped so that a single word cannot outweigh the switch penalty, unless its
        script excludes the language.
        """
        char_scores = self.gram_scores.take(words.grams[0], axis=0)
        for ngrams in words.grams[1:]:
            char_scores += self.gram_scores.take(ngrams, axis=0)
        scores = np.add.reduceat(char_scores, words.starts).T.astype(
            np.float64, order="C"
        )
        is_excluded = ~self.candidates.T[:, words.scripts]
        scores[is_excluded] = -np.inf
        scores = np.maximum(scores - scores.max(axis=0), -self.switch_penalty / 2)
        scores[is_excluded] = -100 * (self.switch_penalty + 1)
        return scores.T


def train_language_model(docs: DataFrame, buckets: int = 2**16) -> LanguageModel:
    """Train a model on the n-grams of every ``text`` that has a ``lang``, hashed into ``buckets``.

    The model is broadcast, so buckets times languages must not exceed ``MAX_MODEL_CELLS``. The
    default allows 256 languages; more raise ``ValueError`` unless ``buckets`` is reduced.
    """
    if not 2 <= buckets <= 2**16:
        raise ValueError("there are from 2 to 65,536 buckets")
    distribute_library(docs.sparkSession)
    labelled_df = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    max_languages = min(MAX_MODEL_CELLS // buckets, isqrt(MAX_MODEL_CELLS))
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"{buckets} buckets allow for at most {max_languages} values of lang"
        )
    shape = (buckets + _N_SCRIPTS, len(languages))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64).ravel()
        lang_ids = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            labels = np.array(
                [lang_ids[lang] for lang in batch["lang"].to_pylist()], np.uint32
            )
            for offset, texts in iter_text_slices(batch["text"]):
                words, text_labels = (
                    _extract_words(texts, buckets),
                    labels[offset : offset + len(texts)],
                )
                char_labels = np.append(
                    text_labels[0], np.repeat(text_labels, np.diff(words.text_starts))
                )
                script_cells = (
                    buckets + words.scripts.astype(int),
                    text_labels[segment_ids(words.bounds)],
                )
                for rows, columns in [
                    *((ngrams, char_labels) for ngrams in words.grams),
                    script_cells,
                ]:
                    counts += np.bincount(
                        rows * len(languages) + columns, minlength=len(counts)
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    totals = (
        labelled_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return _estimate_model(languages, counts[:buckets], counts[buckets:])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct column with the fields ``lang``, ``score`` and ``spans``.

    ``spans`` lists the ``lang``, ``start`` and ``end`` of each span, in code points. A language's
    score is the fraction of letters in its spans, weighted by span confidence. ``lang`` is the
    top-scoring language, with ties broken by first appearance. Rows are classified independently.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages.
    """
    slice_bytes = 2 * _MAX_CELLS // max(len(model.languages), 4)
    language_col = map_texts(
        docs.sparkSession, LanguageModel.identify, model, _RESULT_TYPE, slice_bytes
    )
    return docs.withColumn("language", language_col)


def _estimate_model(
    languages: list[str], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageModel:
    """Fit the model, smoothing each language towards the mean so rare ones are not penalized."""
    has_words = script_counts.any(axis=0)
    if not has_words.any():
        return LanguageModel(
            (), np.zeros((2, 0), np.float32), np.zeros((_N_SCRIPTS, 0), bool)
        )
    ngram_counts = ngram_counts[:, has_words]
    script_counts = script_counts[:, has_words]
    ngram_counts[0] = 0
    freqs = ngram_counts / ngram_counts.sum(axis=0)
    mean_freqs = freqs.mean(axis=1, keepdims=True)
    scores = (
        np.log((0.99 * freqs + 0.01 * mean_freqs + 1e-9) / (mean_freqs + 1e-9))
        / _NGRAM_ORDERS
    )
    candidates = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    candidates[~candidates.any(axis=1)] = True
    observed_langs = tuple(
        lang for lang, is_observed in zip(languages, has_words) if is_observed
    )
    return LanguageModel(
        observed_langs, np.ascontiguousarray(scores, np.float32), candidates
    )


def _extract_words(texts: list[str], buckets: int) -> _WordBatch:
    """Split texts into words and hash each letter's unigram, left bigram and centered trigram.

    N-grams only include letters from the same word.
    """
    code_points, text_starts = to_code_points(texts)
    script_table, lowercase_table = _build_letter_tables()
    scripts = script_table[code_points]
    letters = lowercase_table[code_points]
    run_starts = np.flatnonzero(is_run_start(scripts))
    letter_runs = np.flatnonzero(scripts[run_starts])
    starts = run_starts[letter_runs]
    ends = run_starts[letter_runs + 1]

    ngrams = np.empty((_NGRAM_ORDERS, len(code_points)), np.uint32)
    hashes = np.zeros(len(code_points), np.uint32)
    for order, shift in enumerate((0, 1, -1)):
        hashes += np.roll(letters, shift)
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        # Bucket 0 is reserved for non-letters and does not contribute to the score.
        ngrams[order] = (((hashes >> 16) * (buckets - 1) >> 16) + 1) * (scripts > 0)
    bounds = np.searchsorted(starts, text_starts)
    return _WordBatch(starts, ends, scripts[starts], bounds, ngrams, text_starts)


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build script ID and lowercase lookup tables by code point. Both map non-letters to 0."""
    characters = all_characters()
    script_table = np.full(len(characters), _N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    lowercase_table = np.arange(len(characters), dtype=np.uint32)
    for code_point in np.flatnonzero(np.strings.isupper(characters)):
        lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    is_letter = np.strings.isalpha(characters)
    return script_table * is_letter, lowercase_table * is_letter
