"""Detect and redact PII using high-confidence patterns, supplemented by a sequence tagger.

The tagger is a linear-chain conditional random field (CRF) over word shapes. It covers PII with no
fixed pattern or validity check, such as national phone numbers, credentials, account numbers and
names.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.llm.batches import map_texts
from paintflow.llm.columns import sanitized_text
from paintflow.llm.crf import ChainCrf
from paintflow.llm.hashing import is_run_start
from paintflow.llm.pii_examples import generate_example_sentences
from paintflow.llm.pii_patterns import Span, find_pattern_spans
from paintflow.llm.word_shapes import N_FEATURES, tokenize

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger for PII spans, using BIO labels.

    Label 0 is outside any span, ``2k + 1`` begins a span of kind ``k`` and ``2k + 2`` continues it.
    """

    kinds: tuple[str, ...]
    crf: ChainCrf

    @classmethod
    def fit(cls, examples: list[tuple[str, list[Span]]]) -> "PiiTagger":
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        tokens = tokenize([text for text, _ in examples])
        labels = np.zeros(len(tokens.starts), np.int64)
        for (text, spans), offset in zip(examples, tokens.text_starts):
            for kind, start, end in spans:
                start_token = np.searchsorted(
                    tokens.ends, offset + max(start, 0), "right"
                )
                end_token = np.searchsorted(tokens.starts, offset + min(end, len(text)))
                span_labels = labels[start_token:end_token]
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
        line_lengths = np.diff(tokens.line_bounds)
        train_mask = np.repeat(line_lengths > 1, line_lengths)
        bounds = np.append(0, np.cumsum(line_lengths[line_lengths > 1]))
        shape = (N_FEATURES, 2 * len(kinds) + 1)
        return cls(
            kinds,
            ChainCrf.fit(
                tokens.features[:, train_mask], labels[train_mask], bounds, shape
            ),
        )

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans from each text's most likely label sequence."""
        tokens = tokenize(texts)
        labels = self.crf.decode(tokens.features, tokens.line_bounds)
        labels[tokens.line_bounds[:-1]] = 0
        tagged_indices = np.flatnonzero(labels)
        kind_ids, is_continuation = np.divmod(labels[tagged_indices] - 1, 2)
        is_span_start = (
            (is_continuation == 0)
            | is_run_start(kind_ids)
            | is_run_start(tagged_indices - np.arange(len(tagged_indices)))
        )
        starts = tokens.starts[tagged_indices[is_span_start]]
        ends = tokens.ends[tagged_indices[np.roll(is_span_start, -1)]]
        text_indices = np.searchsorted(tokens.text_starts, starts, "right") - 1

        spans = [[] for _ in texts]
        for text_index, kind_id, start, end in zip(
            text_indices, kind_ids[is_span_start], starts, ends
        ):
            offset = tokens.text_starts[text_index]
            spans[text_index].append(
                Span(self.kinds[kind_id], int(start - offset), int(end - offset))
            )
        return spans

    def find(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's pattern matches, plus any tagged spans that do not overlap them."""
        return [
            _merged(find_pattern_spans(t), tagged_spans)
            for t, tagged_spans in zip(texts, self.tag(texts))
        ]

    def redact(self, texts: list[str]) -> list[str]:
        return [
            _redact_text(text, findings)
            for text, findings in zip(texts, self.find(texts))
        ]


def train_tagger(labeled_df: DataFrame, max_rows: int = 20_000) -> PiiTagger:
    """Train a tagger on sentences in ``text``, annotated with ``spans``.

    ``spans`` is an array of ``kind``, ``start`` and ``end`` structs. At most ``max_rows`` rows are
    used, sampled by hash. Null and incomplete spans are ignored.
    """
    rows = labeled_df.select(sanitized_text().alias("text"), "spans")
    sampled_rows = rows.orderBy(F.xxhash64("text", "spans")).take(max_rows)

    def parse_valid_spans(spans: list | None) -> list[Span]:
        parsed_spans = (
            Span(span["kind"], span["start"], span["end"])
            for span in spans or ()
            if span
        )
        return [span for span in parsed_spans if None not in span]

    return PiiTagger.fit(
        [(text, parse_valid_spans(spans)) for text, spans in sampled_rows]
    )


@cache
def starter_tagger() -> PiiTagger:
    """Return the default tagger, trained on the library's built-in synthetic sentences."""
    return PiiTagger.fit(generate_example_sentences())


def find_personal_data(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Add a ``pii`` column with each finding's ``kind``, ``start``, ``end`` and ``certain`` flag.

    Findings are sorted by start. Offsets are in code points, end exclusive. ``certain`` findings
    come from pattern matches and may overlap each other; the tagger only supplements them. Each row
    is scanned independently, and a null or empty text has no findings.
    """
    findings = map_texts(
        docs.sparkSession, PiiTagger.find, tagger or starter_tagger(), _FINDINGS_TYPE
    )
    return docs.withColumn("pii", findings)


def redact_personal_data(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Replace each finding in ``text`` with its kind, such as ``[EMAIL]``. Nulls are preserved."""
    redacted_text = map_texts(
        docs.sparkSession, PiiTagger.redact, tagger or starter_tagger(), pa.string()
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted_text))


def _merged(pattern_spans: list[Span], tagged_spans: list[Span]) -> list[tuple]:
    starts = [span.start for span in pattern_spans]
    running_max_end = [0, *accumulate((span.end for span in pattern_spans), max)]
    non_overlapping = [
        span
        for span in tagged_spans
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]
    findings = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in non_overlapping
    ]
    return sorted(findings, key=lambda finding: finding[1])


def _redact_text(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
