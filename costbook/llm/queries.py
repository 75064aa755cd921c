"""High-level entry points that apply each corpus operator to a whole table in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm import (
    bpe,
    language_model,
    mixing,
    quality,
    token_counts,
    toxicity,
    unigrams,
    warc,
)
from costbook.llm.frames import deduplicate_by_id
from costbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from costbook.llm.neighbours import NeighbourSearch
from costbook.llm.range_join import RangeJoin
from costbook.llm.repeated_lines import delete_repeated_runs
from costbook.sources.scratch import create_scratch_dir

# Weights are assigned round-robin to sources sorted by name. The total budget is 150% of all words.
STANDARD_MIX = {"weights": (3, 1, 2), "budget_ratio": 1.5, "max_epochs": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with trigram and unigram models, both trained on 6/7 of the corpus.

    The trigram model uses leave-one-out scoring for documents in its training set.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    train_docs = docs.filter(~held_out)
    scored = language_model.train(train_docs).score(docs, trained_on=~held_out)
    baseline = unigrams.score_by_unigrams(docs, unigrams.count_tokens(train_docs))
    metrics = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return baseline.join(scored, "doc_id").select(
        "doc_id", held_out.alias("held_out"), *metrics
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, directly or transitively."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(
        docs, bpe.Vocabulary.load(ranks_path), packed=True
    ).select(
        "doc_id",
        F.expr("length(token_ids) div 4 AS n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least three lines or fifty words, keeping the first occurrence."""
    return delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and predict category probabilities for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = toxicity.get_labelled_texts(
        docs, read_table(spark, data_dir, "labels"), ["toxic"]
    )
    model = toxicity.fit(labelled, ["toxic"], kinds=3)
    probability_cols = (f"p_{name}" for name in ("toxic", *model.categories[:-1]))
    return model.predict(docs).select("doc_id", "toxic", *probability_cols)


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and read them back."""
    output_dir = archive_dir or create_scratch_dir(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archives(spark, output_dir).select(
        F.col("headers")[warc.PAGE_ID.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")[warc.REFERS_TO_PAGE_ID.lower()]
        .cast("long")
        .alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    return quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count each document's tokens by paragraph."""
    sectioned = token_counts.with_paragraph_sections(
        read_table(spark, data_dir, "documents")
    )
    return token_counts.attribute_tokens(sectioned, bpe.Vocabulary.load(ranks_path))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourSearch(k=20).nearest(
        embeddings, embeddings.filter("vec_id % 20 = 0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), **STANDARD_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, directly or transitively."""
    return RangeJoin(min_cosine=0.95).groups(read_table(spark, data_dir, "embeddings"))
