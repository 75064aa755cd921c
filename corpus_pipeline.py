"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the output of the previous stage, and the directory of the input
tables. All stages except the last return the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm import bpe, mixing, quality
from costbook.llm.frames import anti_join_ids, deduplicate_by_id
from costbook.llm.near_duplicates import drop_near_duplicates
from costbook.llm.queries import STANDARD_MIX, read_table
from costbook.llm.repeated_lines import delete_repeated_runs
from costbook.llm.words import WORD_PATTERN, sanitize_text
from costbook.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Very long texts are evaluated in full, using the same ratios as other texts.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    quality_results = quality.evaluate_quality(
        docs, read_table(spark, sf_dir, "labels")
    )
    return anti_join_ids(docs, quality_results.filter("NOT kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents this leaves with no words.

    Null and empty texts pass through unchanged. Very long texts are scanned in full.
    """
    deduplicated = delete_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    changed = F.col("n_deleted_lines") > 0
    return (
        deduplicated.filter(~changed | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares at least 80% of its five-word shingles.

    All null and empty texts are kept. Very long texts are compared on all their shingles.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the standard mix.

    Null and empty texts are dropped. Very long texts are kept or dropped whole, never truncated.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.apply_mix(docs, mixing.plan_mix(docs, **STANDARD_MIX)).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, and flag whether its text round-trips.

    Null and empty texts produce no token ids. Very long texts are encoded without truncation.
    """
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next.

    Rows with a null id are dropped and the rest are deduplicated by id, though the mix may upsample
    them later. Extra columns are ignored, and every stage accepts empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
