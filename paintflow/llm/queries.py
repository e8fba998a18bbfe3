"""Named queries that each run one operator, with standard settings, on a data directory.

The directory holds the Parquet table ``documents`` and, for some queries, ``labels`` or
``benchmark``. Where an operator outputs text or arrays, the query reports counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.llm.alignment import Aligner
from paintflow.llm.columns import count_matches, in_fold, find_matches, sanitized_text
from paintflow.llm.contamination import find_contamination
from paintflow.llm.languages import identify_languages, train_language_model
from paintflow.llm.line_templates import drop_template_lines
from paintflow.llm.manifest import build_manifest
from paintflow.llm.minhash import MinHash
from paintflow.llm.mixing import mix_sources
from paintflow.llm.near_duplicates import group_near_duplicates
from paintflow.llm.packing import pack_documents
from paintflow.llm.pii import find_personal_data
from paintflow.llm.pii_patterns import PATTERN_KINDS
from paintflow.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from paintflow.llm.quality_rules import (
    apply_rules,
    base_rules,
    standard_rules,
    text_metrics,
)
from paintflow.llm.quotas import source_key
from paintflow.llm.repeated_passages import remove_repeated_passages
from paintflow.llm.token_counts import count_tokens
from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import with_row_numbers
from paintflow.operators.sizes import repartition_for_parsing
from paintflow.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_quality_holdout()))


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    weight_index = ((F.col("weight") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    numbered = with_row_numbers(sources, [], ["key"], "weight")
    return numbered.withColumn(
        "weight", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII regex match counts by kind, their digest, and all spans as text."""

    def format_spans(findings: Column) -> Column:
        parts = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(parts, ",")

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("pii", lambda f: f.certain & (f.kind == kind))).cast(
            "long"
        )

    return find_personal_data(_documents(spark, data_dir)).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(F.filter("pii", lambda f: f.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(_documents(spark, data_dir), MinHash(shingle_words=4))


def line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with boilerplate lines removed, and the templates those lines matched."""
    return drop_template_lines(
        _documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        "text",
        F.array_join(F.array_distinct("dropped_lines.template"), "\n").alias(
            "templates"
        ),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(_documents(spark, data_dir), model_path).select(
        "doc_id", "n_tokens"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words in 13-grams shared with the benchmark, and the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _documents(spark, data_dir), benchmark, columns=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained on two thirds of the corpus."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(1, 3)
    spans = F.transform(
        "language.spans", lambda s: F.concat_ws(":", s.lang, s.start, s.end)
    )
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.array_join(spans, ",").alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base rules, and whether it is kept."""
    words = find_matches(sanitized_text()).alias("words")
    tokenized = _documents(spark, data_dir).select("doc_id", "text", words)
    with_metrics = tokenized.withColumns(text_metrics(F.col("words")))
    metrics = {name: F.col(name) for name in text_metrics()}
    base_failed = F.greatest(*base_rules(metrics).values()).alias("base_failed")
    evaluated = apply_rules(with_metrics, standard_rules(metrics))
    return evaluated.select("doc_id", *metrics, base_failed, "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier 13-grams, and hash the rest."""
    deduplicated = remove_repeated_passages(
        _documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.array_join(find_matches(sanitized_text()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, and its source's target."""
    size = count_matches(sanitized_text()).alias("size")
    sized = materialize(_documents(spark, data_dir).select("doc_id", "source", size))
    mix = mix_sources(sized, cycling_weights, size=F.col("size"))
    keyed = mix.documents.withColumn("key", source_key(F.col("source")))
    sampled_words = (F.col("size") * F.size("taken_for")).alias("taken")
    joined = lookup_join(keyed, mix.sources.drop("source"), "key", "doc_id")
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each document chunk with a checksum."""
    chunks = pack_documents(_documents(spark, data_dir))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on each document and report how common its links are in the corpus."""
    docs = _documents(spark, data_dir)
    aligner = Aligner()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligner.align(docs, aligner.count_links(docs), views=["groups"])
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def audit_corpus_copy(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Return each document's manifest digests and whether it is unchanged in ``docs_copy``."""
    siblings = F.transform("proof", lambda step: F.concat(step.left, step.right))
    digest = F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256")
    audited = build_manifest(docs).audit(docs_copy)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _is_quality_holdout() -> Column:
    return in_fold(0, 5)
