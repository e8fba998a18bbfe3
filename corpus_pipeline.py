"""Build a training data mix from raw documents in five stages.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Null text is treated
as empty, other nulls pass through, and an empty input produces an empty result.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.llm.columns import WORD_PATTERN
from paintflow.llm.contamination import drop_contaminated
from paintflow.llm.line_templates import drop_template_lines
from paintflow.llm.mixing import mix_sources
from paintflow.llm.near_duplicates import drop_near_duplicates
from paintflow.llm.quality_classifier import drop_low_quality
from paintflow.llm.queries import (
    QUALITY_THRESHOLD,
    cycling_weights,
    fit_quality_model,
    read_corpus_table,
)
from paintflow.operators.sizes import repartition_for_parsing
from paintflow.session import build_session
from paintflow.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. If there are no labels, keep all documents."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir), QUALITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop documents this leaves without words, and update ``n_chars``.

    Near-duplicates retain the same lines as their originals so the next stage can still detect them.
    """
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    stripped_df = drop_template_lines(
        docs.select("doc_id", "text", row_without_text), keep_copies=True
    )
    is_unchanged = F.size("dropped_lines") == 0
    output_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_row = output_row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(text_length)
        )
    return (
        stripped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(output_row.alias("r"))
        .select("r.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate cluster.

    Matching uses five-word shingles and a similarity threshold of 0.8.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, where at least 5% of the words overlap benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row each time a document is sampled.

    Adds ``size``, ``taken_for`` and ``epoch``, overwriting any existing columns with those names.
    All other columns pass through.
    """
    return mix_sources(docs, cycling_weights).repeated()


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(
            stage(spark, repartition_for_parsing(docs, "doc_id"), sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
