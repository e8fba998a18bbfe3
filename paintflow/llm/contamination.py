"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every ``gram`` consecutive words and keeps
the smallest hash of each sliding window. Equal windows keep the same hash, so a join on these few
fingerprints meets every shared window. Each hit is then extended to the whole windows around it,
which are compared with the benchmark's word for word. The result is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.functions.lambdas import let, named_struct
from paintflow.llm.columns import (
    count_matches,
    map_windows,
    find_matches,
    phrase_at,
    rolling_reduce,
    sanitized_text,
)
from paintflow.llm.selection import broadcast_if_small
from paintflow.operators.joins import lookup_join
from paintflow.sources.scratch import materialize

# A word is a run of ASCII letters, digits and any characters beyond ASCII. Java tests a list of
# single characters by one table lookup, and ranges one after the other.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{n:02X}" for n in range(128) if not chr(n).isalnum())
)


@dataclass(frozen=True)
class WinnowingConfig:
    """What counts as contamination, and how it is searched for.

    A window is ``window`` consecutive words of an item, or all the words of a shorter one. A
    document is contaminated if some of its words, and at least ``percent`` of them, lie in one.
    The benchmark's fingerprints are broadcast up to ``max_broadcast`` of them, and joined by a
    shuffle beyond. Neither that nor ``gram`` changes the result.
    """

    window: int = 13
    percent: int = 5
    gram: int = 6
    max_broadcast: int = 5_000_000

    def __post_init__(self) -> None:
        if min(self.window, self.gram) < 1:
            raise ValueError("windows and grams have at least one word")

    def minima(self, words: Column, reach: int) -> Column:
        """The smallest gram hash within every ``reach`` consecutive words."""
        gram = min(self.gram, reach)
        parts = words if gram > 1 else F.transform(words, lambda word: F.xxhash64(word))
        return rolling_reduce(
            rolling_reduce(parts, gram, F.xxhash64), self.grams_within(reach), F.least
        )

    def grams_within(self, reach: int) -> int:
        return max(reach - self.gram, 0) + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: WinnowingConfig = WinnowingConfig(),
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. ASCII punctuation and the case of A to Z do not
    matter. Adds ``n_words``, ``hit_words`` (sorted positions, from 0), ``item_ids`` (as sorted
    strings) and ``contaminated``. Null and empty texts have no words, on either side. Items that
    share an id count as one, and an item without id hits words but is not listed. Every row is
    judged by its own text, whatever its ``doc_id``.

    ``columns`` are those of ``docs`` that pass through. They are shuffled when the hits are many,
    so leave ``text`` out where it is not needed.
    """
    counted = F.struct(*columns).withField(
        "n_words", count_matches(sanitized_text(), _WORD_PATTERN)
    )
    rows = docs.select(_row_key(), counted.alias("row"))
    added = {
        "hit_words": F.coalesce("hit_words", F.array()),
        "item_ids": F.coalesce("item_ids", F.array()),
        "contaminated": F.coalesce("contaminated", F.lit(False)),
    }
    whole = reduce(
        lambda row, field: row.withField(*field), added.items(), F.col("row")
    )
    joined = rows.join(materialize(_find_hits(docs, benchmark, rule)), "key", "left")
    return joined.select(whole.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """The rows that ``find_contamination`` does not call contaminated, with their own columns."""
    tainted = materialize(
        _find_hits(docs, benchmark, rule).filter("contaminated").select("key")
    )
    rows = docs.select(_row_key(), F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(tainted), "key", "left_anti").select("row.*")


def _row_key() -> Column:
    return named_struct(id=F.col("doc_id"), digest=F.xxhash64("text")).alias("key")


def _ascii_lowercase_words() -> Column:
    return find_matches(
        F.translate(sanitized_text(), ascii_uppercase, ascii_lowercase), _WORD_PATTERN
    )


def _lowercase_words() -> Column:
    """The same words with every letter in lower case, which is much cheaper than with only A to Z.

    Equal ``_words`` stay equal, as fingerprints need: the one letter whose lower case depends on
    its neighbours, sigma, is given a single form.
    """
    return find_matches(
        F.replace(F.lower(sanitized_text()), F.lit("ς"), F.lit("σ")), _WORD_PATTERN
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, rule: WinnowingConfig
) -> DataFrame:
    """One row for each document with a hit. Only those with a seed are split a second time."""
    windows = materialize(_item_windows(benchmark, rule))
    # At most one row for each number of words up to a whole window.
    reach_of = dict(windows.select("width", "reach").distinct().collect()) or {
        1: rule.window
    }
    reaches = sorted(set(reach_of.values()))

    def sample(fraction: float) -> DataFrame:
        return _winnow_fingerprints(docs.sample(fraction), reaches, rule, thinned=True)

    wanted = materialize(windows.select("fingerprint").distinct())
    place = F.struct("key", "start")
    if wanted.count() <= rule.max_broadcast:
        found = _winnow_fingerprints(docs, reaches, rule, thinned=False)
        seeds = found.join(F.broadcast(wanted), "fingerprint", "left_semi")
    else:
        found = _winnow_fingerprints(docs, reaches, rule, thinned=True)
        seeds = lookup_join(found, wanted, "fingerprint", place, "left_semi", sample)
    seeded = seeds.groupBy("key").agg(
        F.collect_set(F.struct("reach", "start")).alias("seeds")
    )
    suspects = _join_texts(materialize(seeded), docs)

    candidates = _expand_seeds_to_windows(suspects, reach_of, rule)
    known = windows.groupBy("phrase", "width").agg(
        F.collect_set("item_id").alias("items")
    )
    shared = lookup_join(candidates, materialize(known), "phrase", place, "inner")
    covered = F.sequence("start", F.col("start") + F.col("width") - 1)
    hits = shared.groupBy("key", "n_words").agg(
        _sorted_union(covered).alias("hit_words"),
        _sorted_union(F.col("items")).alias("item_ids"),
    )
    n_hit = F.size("hit_words").cast("long")
    n_words = F.col("n_words").cast("long")
    return hits.withColumn("contaminated", 100 * n_hit >= rule.percent * n_words)


def _join_texts(seeded: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each document's text. Seeds have no bound in size, so the keys alone pick the texts."""
    keys = broadcast_if_small(seeded.select("key"))
    return (
        docs.select(_row_key(), "text")
        .join(keys, "key", "left_semi")
        .join(seeded, "key")
    )


def _item_windows(benchmark: DataFrame, rule: WinnowingConfig) -> DataFrame:
    """Every window of every item, with the fingerprint of its first ``reach`` words.

    Documents are winnowed once for each reach in use, so those of short items are powers of two.
    """
    words = F.col("words")
    folded = F.col("folded")
    width = F.col("width")
    powers = reversed(range((rule.window - 1).bit_length()))
    reaches = [rule.window, *(2**power for power in powers)]
    split = _ascii_lowercase_words().alias("words"), _lowercase_words().alias("folded")
    items = (
        benchmark.select(F.col("item_id").cast("string"), *split)
        .withColumn("width", F.least(F.size(words), F.lit(rule.window)))
        .filter(width > 0)
    )

    def window(minimum: Column, at: Column) -> Column:
        return named_struct(
            phrase=F.array_join(F.slice(words, at + 1, width), " "), fingerprint=minimum
        )

    minima = F.coalesce(
        *(F.when(width >= reach, rule.minima(folded, reach)) for reach in reaches)
    )
    windows = F.transform(F.slice(minima, 1, F.size(words) - width + 1), window)
    reach = F.coalesce(*(F.when(width >= reach, reach) for reach in reaches)).alias(
        "reach"
    )
    return items.select("item_id", "width", reach, F.inline(windows))


def _winnow_fingerprints(
    docs: DataFrame, reaches: list[int], rule: WinnowingConfig, thinned: bool
) -> DataFrame:
    """Each window's minimum, with the ``start`` of the block of windows that it lies in.

    A block has as many windows as a window has grams. Neighbours mostly share their minimum, and
    ``thinned`` gives it once for all those of a block, which pays only ahead of a shuffle.
    """

    def winnowed(words: Column, reach: int) -> Column:
        block = rule.grams_within(reach)
        minima = rule.minima(words, reach)

        def without_repeats(values: Column) -> Column:
            def if_new(least: Column, at: Column) -> Column:
                return F.when(
                    (at % block == 0) | (least != F.get(values, at - 1)), least
                )

            return F.transform(values, if_new)

        kept = let(minima, without_repeats) if thinned else minima
        return named_struct(reach=F.lit(reach), block=F.lit(block), minima=kept)

    by_reach = let(
        _lowercase_words(),
        lambda words: F.array(*(winnowed(words, r) for r in reaches)),
    )
    return (
        docs.select(_row_key(), "text")
        .select("key", F.inline(by_reach))
        .select(
            "key", "reach", "block", F.posexplode("minima").alias("at", "fingerprint")
        )
        .filter(F.col("fingerprint").isNotNull())
        .selectExpr("key", "reach", "fingerprint", "`at` - `at` % block AS start")
    )


def _expand_seeds_to_windows(
    suspects: DataFrame, reach_of: dict[int, int], rule: WinnowingConfig
) -> DataFrame:
    """Extend each seed to the windows that it stands for, in every width of its reach."""

    def contexts(words: Column) -> Column:
        def around(seed: Column) -> Column:
            near = F.slice(words, seed.start + 1, 2 * rule.window - 1)
            return named_struct(
                n_words=F.size(words), reach=seed.reach, start=seed.start, context=near
            )

        return F.transform("seeds", around)

    def windows(width: int, reach: int) -> Column:
        spanned = F.when(
            F.col("reach") == reach, rule.grams_within(reach) + width - 1
        ).otherwise(0)
        context = F.col("context")
        within = F.slice(context, 1, spanned)
        return map_windows(within, width, lambda at: phrase_at(context, at, width))

    extended = F.concat(*(windows(width, reach) for width, reach in reach_of.items()))
    return (
        suspects.select("key", F.inline(let(_ascii_lowercase_words(), contexts)))
        .select("key", "n_words", "start", F.inline(extended))
        .select(
            "key", "n_words", "phrase", (F.col("start") + F.col("at")).alias("start")
        )
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
