"""Rank rows by id within each group using a bitmap index instead of a sort.

A group's ids are stored in containers of 64 words of 64 bits. Empty containers and words are
omitted, so ids may be dense or sparse. Each container has a bitmap of its non-empty words and a
directory of prefix counts, so computing a rank takes two popcounts and two additions.
Bitmaps are merged map-side before the shuffle, and only the containers need to be sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import with_running_aggregates, with_row_numbers
from paintflow.sources.scratch import materialize

_WORD_SHIFT = 6
_BITS_PER_WORD = 2**_WORD_SHIFT
# Null ids go in a dedicated container that sorts before all others.
_NULL_ID_SENTINEL = -(2**62)


def with_ranks(df: DataFrame, tiebreak_cols: list[str]) -> DataFrame:
    """Add a zero-based ``rank`` by ``doc_id`` within each ``group``, and the group size as ``width``.

    ``df`` must be materialized and have no null groups. Null ids sort first. A bitmap cannot
    distinguish duplicate ids, so rows in a bitmap word that contains duplicates are ranked by a
    sort instead. That sort uses ``tiebreak_cols``, which must break all ties.
    """
    positioned_df = df.withColumns(
        {
            "container": F.coalesce(
                F.shiftright("doc_id", 2 * _WORD_SHIFT), F.lit(_NULL_ID_SENTINEL)
            ),
            "word": F.pmod(
                F.shiftright(F.zeroifnull("doc_id"), _WORD_SHIFT), _BITS_PER_WORD
            ).cast("int"),
            "bit": F.pmod("doc_id", _BITS_PER_WORD).cast("int"),
        }
    )
    index_df = _index(positioned_df)
    word_index = _count_bits_below(F.col("present"), F.col("word"))
    ranked_df = positioned_df.join(index_df, ["group", "container"]).select(
        *positioned_df.columns,
        "width",
        (F.col("before") + F.get("directory", word_index)).alias("word_start"),
        _count_bits_below(F.get("words", word_index), F.col("bit")).alias("within"),
        (F.getbit("tied", "word") == 1).alias("is_tied"),
    )
    if not index_df.filter(F.col("tied") != 0).isEmpty():
        tied_df = materialize(ranked_df.filter("is_tied"))
        partition_cols = ["group", "container", "word"]
        numbered_df = with_row_numbers(
            tied_df, partition_cols, ["doc_id", *tiebreak_cols], "within"
        )
        zero_based_df = numbered_df.withColumn("within", F.col("within") - 1)
        ranked_df = ranked_df.filter(~F.col("is_tied")).unionByName(zero_based_df)
    rank = F.col("word_start") + F.col("within")
    return ranked_df.select(*df.columns, rank.alias("rank"), "width")


def _index(positioned_df: DataFrame) -> DataFrame:
    """Build one index row per container, with the group's preceding row count in ``before``."""
    bits = F.coalesce(F.bit_or(_bit_mask(F.col("bit"))), F.lit(0))
    words_df = positioned_df.groupBy("group", "container", "word").agg(
        bits.alias("bits"), (F.count("*") - F.bit_count(bits)).alias("surplus")
    )
    word_mask = _bit_mask(F.col("word"))
    size = F.bit_count("bits") + F.col("surplus")
    entry = F.struct("word", F.struct("bits", size.alias("size")))
    aggregated_df = words_df.groupBy("group", "container").agg(
        F.bit_or(word_mask).alias("present"),
        F.bit_or(F.when(F.col("surplus") > 0, word_mask).otherwise(0)).alias("tied"),
        F.map_from_entries(F.collect_list(entry)).alias("entries"),
        F.sum(size).alias("size"),
    )
    all_words = F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1))
    sorted_entries = F.array_compact(
        F.transform(all_words, lambda word: F.col("entries")[word])
    )

    def append_prefix_sum(acc: Column, count: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + count)

    directory = F.aggregate(
        "entries.size", F.array(F.lit(0).cast("long")), append_prefix_sum
    )
    containers_df = materialize(
        aggregated_df.withColumn("entries", sorted_entries)
        .withColumns({"words": F.col("entries.bits"), "directory": directory})
        .drop("entries")
    )
    offsets_df = containers_df.withColumn("through", F.col("size"))
    offsets_df = with_running_aggregates(
        offsets_df, ["group"], ["container"], {"through": F.sum}
    )
    offsets_df = offsets_df.withColumn("before", F.col("through") - F.col("size"))
    group_sizes_df = containers_df.groupBy("group").agg(F.sum("size").alias("width"))
    sample_keys = containers_df.select("group").sample
    return materialize(
        lookup_join(
            offsets_df, group_sizes_df, "group", "container", sample=sample_keys
        )
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _count_bits_below(word: Column, position: Column) -> Column:
    upper_bits = F.call_function("shiftrightunsigned", word, position)
    return (F.bit_count(word) - F.bit_count(upper_bits)).cast("long")
