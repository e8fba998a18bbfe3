"""Text column expressions composed of built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paintflow.functions.lambdas import let, named_struct

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def sanitized_text(col_name: str = "text") -> Column:
    """Return the text with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def find_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, which matches words by default."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.size(find_matches(text, pattern)).cast("long")


def rolling_reduce(
    items: Column, width: int, merge: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` items to one value; empty if there are fewer items.

    Each pass merges two windows into one of up to twice the width. The two may overlap, so
    ``merge`` must tolerate overlap, as a minimum or a hash does.
    """
    if width == 1:
        return items
    step = width // 2

    def merge_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - step, F.lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, step + 1, count)
        return F.zip_with(left, right, lambda x, y: merge(x, y))

    return let(rolling_reduce(items, width - step, merge), merge_halves)


def phrase_at(words: Column, start: Column, width: int) -> Column:
    """Return a struct of the ``width``-word ``phrase`` at ``start`` and its position, ``at``."""
    return named_struct(
        phrase=F.concat_ws(" ", *(F.get(words, start + n) for n in range(width))),
        at=start,
    )


def map_windows(items: Column, width: int, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the start index of each sliding window of ``width`` items."""
    first_items = F.slice(items, 1, F.greatest(F.size(items) - width + 1, F.lit(0)))
    return F.transform(first_items, lambda _, i: func(i))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
