"""Test source targets against a reference allocation, and sampling against its probabilities."""

import math

import pytest
from pyspark.sql import functions as F

from costbook.llm import frames, mixing, queries
from costbook.operators import running
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_duplicates_and_conflicting_columns,
    make_document_table,
    documents,
    get_physical_plan,
    prose,
    words,
)


def _reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        capped = {
            name
            for name in uncapped
            if budget_per_weight * weights[name] > max_epochs * sizes[name]
        }
        if not capped:
            return targets | {
                name: budget_per_weight * weights[name] for name in uncapped
            }
        targets |= {name: max_epochs * sizes[name] for name in capped}
        uncapped -= capped
    return targets


def test_query_meets_all_source_targets(spark, data_dir, spark_settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 10 + n % 90) for n in range(400)),
        prose(0, 20_000),
    ]
    table = make_document_table(
        texts, ["big", "Z", "big", None, "é", "big", "", "a10", "a9", "big", "🙂"]
    )
    input_dir = data_dir(documents=table)
    actual = collect_by_id(queries.source_mix(spark, input_dir))
    assert [actual[doc_id].size for doc_id in range(len(texts))] == [
        len(words(text)) for text in texts
    ]

    source_names = [*sorted(set(table["source"].drop_null().to_pylist())), None]
    rows_by_source = {
        name: [row for row in actual.values() if row.source == name]
        for name in source_names
    }
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(source_names)}
    for name, target in _reference_targets(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        rows = rows_by_source[name]
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = target // sizes[name]
        assert {row.copies for row in rows if row.size} <= {epochs, min(epochs + 1, 2)}

    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_by_id(queries.source_mix(spark, input_dir)) == actual


def test_sampling_is_weighted_by_quality(spark):
    docs_df = documents(spark, ["word"] * 8000)
    quality = F.expr("array(1, 4, NULL, double('nan'))[doc_id % 4]")
    plan_df = mixing.plan_mix(docs_df, [1], budget_ratio=0.05, quality=quality)
    sample_sizes = dict(plan_df.groupBy(F.expr("doc_id % 4")).sum("taken").collect())
    assert (sample_sizes[0] + sample_sizes[1], sample_sizes[2], sample_sizes[3]) == (
        400,
        0,
        0,
    )
    assert 2.8 < sample_sizes[1] / sample_sizes[0] < 5


def test_sampled_documents_match_sort_based_reference(spark):
    texts = [prose(n % 7, 3 + n % 40) + " again" * (n % 30) for n in range(300)]
    docs_df = documents(spark, texts, ["a", "b", None]).repartition(5)
    plan = collect_by_id(mixing.plan_mix(docs_df, [3, 1, 2], budget_ratio=1.1, seed=7))
    hashes = dict(docs_df.select("doc_id", F.xxhash64("doc_id", F.lit(7))).collect())

    def get_sampling_key(row):
        tokens = words(texts[row.doc_id])
        lexical_diversity = math.log1p(len(set(tokens))) / math.log1p(len(tokens))
        return -math.log(hashes[row.doc_id] % 2**64 / 2**64) / lexical_diversity

    for source in ("a", "b", None):
        rows = sorted(
            (row for row in plan.values() if row.source == source), key=get_sampling_key
        )
        epochs, remaining_budget = divmod(rows[0].target, rows[0].source_size)
        assert {row.copies for row in rows} == {epochs, epochs + 1}
        for row in rows:
            assert row.copies == epochs + (row.size / 2 <= remaining_budget)
            remaining_budget -= row.size


def test_physical_plan_has_no_python_udfs_or_cross_joins(spark, monkeypatch):
    for module in (mixing, frames, running):
        monkeypatch.setattr(module, "materialize", lambda df: df)
    docs_df = documents(spark, ["a"])
    plan = get_physical_plan(mixing.apply_mix(docs_df, mixing.plan_mix(docs_df, [1])))
    assert not any(
        node in plan for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_named_weights_with_duplicates_and_conflicting_columns(spark):
    docs_df = add_duplicates_and_conflicting_columns(
        documents(spark, ["a b", "c d", "e f", None], ["x", None, "unlisted", "x"])
    )
    mixed_df = mixing.apply_mix(
        docs_df, mixing.plan_mix(docs_df, {"x": 3, None: 1}, budget_ratio=4 / 3)
    )
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert sorted(mixed_df.select("doc_id", "epoch").collect()) == [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 1),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_zero_targets(spark, texts):
    plan_df = mixing.plan_mix(documents(spark, texts), [1]).select("target", "taken")
    assert plan_df.collect() == [(0, 0)] * len(texts)
