"""Test the Bloom filter language model against exact counts, and unigram scores against SQL."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costbook.llm import bloom, language_model, queries, sql, unigrams
from costbook.llm.batches import counts_to_offsets
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_duplicates_and_conflicting_columns,
    documents,
    prose,
)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 60_000, dtype=np.uint64)
    counts = np.minimum(rng.zipf(1.7, len(keys)), 2**40) - 1
    shard = np.frombuffer(bloom.build_shard(keys, counts), np.uint8)
    errors = bloom.probe(shard, counts_to_offsets([len(shard)]), keys) - bloom.quantise(
        counts
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.01


def _generate_markov_texts(count):
    """Yield texts from a Markov chain in which each word has three possible successors."""
    rng = random.Random(1)
    for _ in range(count):
        word = rng.randrange(200)
        yield " ".join(
            f"w{(word := (7 * word + rng.randrange(3)) % 200)}" for _ in range(60)
        )


def _reference_scores(texts, ngrams, leave_out_count):
    sequences = [("", *corpus.tokenize_lowercase(text), "") for text in texts]
    counts = Counter(
        tokens[end - n : end]
        for tokens in sequences
        for end in range(2, len(tokens) + 1)
        for n in range(1, min(ngrams.order, end) + 1)
    )
    total_tokens = sum(len(tokens) - 1 for tokens in sequences)

    def estimate_count(ngram):
        return max(
            float(bloom.expected_count(bloom.quantise(counts[ngram])))
            - leave_out_count,
            0,
        )

    def estimate_probability(tokens, end):
        prob = max(estimate_count(tokens[end - 1 : end]), 1) / (
            total_tokens + 2 - leave_out_count
        )
        for n in range(2, min(ngrams.order, end) + 1):
            if context_count := estimate_count(tokens[end - n : end - 1]):
                weight = (
                    ngrams.max_trust
                    * context_count
                    / (context_count + ngrams.half_trust_count)
                )
                prob = (
                    weight * estimate_count(tokens[end - n : end]) / context_count
                    + (1 - weight) * prob
                )
        return prob

    return [
        sum(
            math.log10(estimate_probability(seq, end)) for end in range(2, len(seq) + 1)
        )
        for seq in sequences
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 2**20])
def test_broadcast_and_sharded_filters_match_reference_scores(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 4000)
    texts = [*EDGE_CASE_TEXTS, *_generate_markov_texts(150)]
    docs_df = documents(spark, texts).repartition(4)
    model = language_model.train(docs_df, broadcast_bytes=broadcast_bytes)
    heads = model.counts.heads()
    assert (
        5
        < model.counts.shards
        <= len(heads.data)
        <= max(broadcast_bytes, model.counts.shards)
    )
    is_resolved = (
        heads.levels(model.ngrams.occurrences(pa.array(texts[1:])))
        != bloom.UNRESOLVED_LEVEL
    )
    assert (is_resolved.any(), is_resolved.all()) == (
        broadcast_bytes > 0,
        broadcast_bytes > 2000,
    )
    for trained_on in (False, True):
        actual = collect_by_id(model.score(docs_df, trained_on=trained_on))
        expected = _reference_scores(texts, model.ngrams, int(trained_on))
        ratios = [
            actual[doc_id].score / expected_score
            for doc_id, expected_score in enumerate(expected)
        ]
        assert np.abs(np.array(ratios) - 1).mean() < 0.005


def test_singleton_ngrams_are_stored_and_increase_score(spark):
    text = " ".join(f"w{n}" for n in range(200))
    model = language_model.train(documents(spark, [text]))
    keys = model.ngrams.occurrences(pa.array([text]))
    assert model.counts.heads().levels(keys).min() == 1
    scores = collect_by_id(
        model.score(documents(spark, [text, " ".join(reversed(text.split()))]))
    )
    assert scores[0].score > scores[1].score + 50


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_trained_on_flag_applies_per_row(spark, broadcast_bytes):
    docs_df = documents(spark, [" ".join(f"w{n}" for n in range(200))] * 3)
    model = language_model.train(
        docs_df.filter("doc_id = 0"), broadcast_bytes=broadcast_bytes
    )
    actual = collect_by_id(
        model.score(docs_df, F.when(docs_df.doc_id < 2, docs_df.doc_id == 0))
    )
    assert actual[0].score + 50 < actual[1].score == actual[2].score
    assert list(actual[0].asDict()) == [*docs_df.drop("text").columns, "score"]


def test_query_applies_leave_one_out_only_to_training_documents(spark, data_dir):
    held_out_id = next(n for n in range(1, 100) if zlib.crc32(b"%d" % n) % 7 == 2)
    texts = [
        " ".join(f"d{doc_id}w{n}" for n in range(200)) for doc_id in range(held_out_id)
    ]
    input_dir = data_dir(documents=corpus.make_document_table([*texts, texts[0]]))
    actual = collect_by_id(queries.language_model_scores(spark, input_dir))
    assert not actual[0].held_out and actual[held_out_id].held_out
    unseen_score = -actual[0].n_tokens * math.log10(actual[0].train_tokens + 1)
    assert actual[0].score == pytest.approx(unseen_score, rel=0.005)
    assert actual[held_out_id].score > unseen_score + 50


def test_unseen_text_scores_depend_on_word_order(spark):
    *train_texts, unseen_text = _generate_markov_texts(300)
    reversed_text = " ".join(reversed(unseen_text.split()))
    model = language_model.train(documents(spark, train_texts))
    scores = collect_by_id(
        model.score(documents(spark, [unseen_text, reversed_text, prose(1, 60)]))
    )
    assert scores[0].score > scores[1].score + 50 > scores[2].score + 100


def test_query_matches_reference_sql(spark, data_dir):
    table = corpus.make_document_table(
        [*EDGE_CASE_TEXTS * 3, *map(prose, range(40)), prose(0, 60_000)]
    )
    ids = range(len(table))
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 7 == 2 for n in ids]}
    )
    actual = sorted(
        queries.language_model_scores(spark, data_dir(documents=table)).collect()
    )
    expected = corpus.run_sql(sql.UNIGRAM_SCORES_SQL, documents=table, folds=folds)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_unigram_scores_are_independent_of_broadcast_size(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "x" * 100, *map(prose, range(10))])
    counts = unigrams.count_tokens(docs_df.filter("doc_id % 2 = 1"))
    without_broadcast, with_broadcast = (
        collect_by_id(unigrams.score_by_unigrams(docs_df, counts, limit))
        for limit in (0, 100)
    )
    for doc_id in with_broadcast:
        assert without_broadcast[doc_id].n_known == with_broadcast[doc_id].n_known
        assert without_broadcast[doc_id].base_score == pytest.approx(
            with_broadcast[doc_id].base_score
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_handles_duplicates_conflicting_columns_and_empty_input(spark, broadcast_bytes):
    docs_df = add_duplicates_and_conflicting_columns(documents(spark, ["two words"]))
    empty_df = documents(spark, [])
    model = language_model.train(empty_df, broadcast_bytes=broadcast_bytes)
    counts = unigrams.count_tokens(empty_df)
    scores = model.score(docs_df).select("score", "row", "kept").collect()
    assert scores == [(pytest.approx(3 * math.log10(0.5)), "theirs", "theirs")] * 3
    base_scores_df = unigrams.score_by_unigrams(docs_df, counts).select(
        "n_tokens", "base_score", "row"
    )
    assert base_scores_df.collect() == [(3, 0, "theirs")] * 3
    assert not model.score(empty_df).collect()
    assert not unigrams.score_by_unigrams(empty_df, counts).collect()
