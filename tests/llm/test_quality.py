"""Test rule statistics against SQL and isolation forest predictions against held-out labels."""

import numpy as np
import pytest

from costbook.llm import quality, queries, sql
from costbook.llm.isolation_forest import IsolationForest
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    documents,
    prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_rule_statistics_match_reference_sql(spark):
    # Synthetic low-quality texts at and around the base rule thresholds.
    boundary_texts = [
        prose(1, 49),
        prose(1, 50),
        f"{prose(2, 30)} {'x ' * 30}",
        f"{prose(2, 30)} {'x ' * 31}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "#*$%&|<> @ a b c A b c a b c",
        "a b",
        "c a b c",
        prose(3, 60_000),
    ]
    table = corpus.make_document_table(texts)
    scored_df = quality.evaluate_quality(
        spark.createDataFrame(table), spark.createDataFrame([], LABEL_SCHEMA)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = scored_df.select("doc_id", *count_columns, "base_failed").collect()
    assert sorted(actual) == corpus.run_sql(sql.RULE_STATISTICS_SQL, documents=table)
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_outliers_have_highest_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    points[:10] += 8
    scores = IsolationForest.fit(points, trees=100, tree_rows=128).score(points)
    assert scores[:10].min() > scores[10:].max() and np.median(scores) < 0.5


def _average_path_length(num_rows):
    """Compute the mean leaf depth of a random binary tree from its recurrence."""
    depths = [0.0, 0.0]
    for size in range(2, num_rows + 1):
        depths.append(
            1 + 2 * sum(n * depths[n] for n in range(size)) / size / (size - 1)
        )
    return depths[num_rows]


def test_scores_match_reference_tree_traversal():
    points = np.random.default_rng(1).integers(0, 4, (80, 3)).astype(float)
    sample = points[:50]
    forest = IsolationForest.fit(sample, trees=10, tree_rows=50)

    def compute_path_length(features, thresholds, point):
        node, node_samples = 1, sample
        while node < 64 and (node_samples != node_samples[0]).any():
            feature = features[node]
            threshold = thresholds[node]
            assert (
                node_samples[:, feature].min()
                <= threshold
                < node_samples[:, feature].max()
            )
            node_samples = node_samples[
                (node_samples[:, feature] > threshold) == (point[feature] > threshold)
            ]
            node = 2 * node + int(point[feature] > threshold)
        return node.bit_length() - 1 + _average_path_length(len(node_samples))

    trees = zip(forest.features, forest.cuts)
    lengths = [
        [compute_path_length(*tree, point) for point in points] for tree in trees
    ]
    assert forest.score(points) == pytest.approx(
        2 ** -(np.mean(lengths, 0) / _average_path_length(50))
    )


def test_threshold_minimizes_misclassified_rows(spark):
    # Synthetic texts with varying amounts of symbol noise and some flipped labels.
    texts = [prose(n).replace(" ", "# ", n % 40) for n in range(120)]
    labels = np.array([(n % 40 < 34) != (n % 17 == 0) for n in range(120)])
    stats_df = quality.compute_rule_statistics(documents(spark, texts))
    model = quality.fit(
        stats_df, spark.createDataFrame(enumerate(map(int, labels)), LABEL_SCHEMA)
    )
    scores = np.array(
        [row.anomaly_score for row in sorted(model.judge(stats_df).collect())]
    )
    thresholds = np.arange(quality._SCORE_STEPS + 1) / quality._SCORE_STEPS
    errors = [
        ((scores < threshold) != labels).sum()
        for threshold in (model.threshold, *thresholds)
    ]
    assert 0 < errors[0] == min(errors)


def test_predictions_match_held_out_labels(spark, sample_data):
    docs_df, labels_df = (
        queries.read_table(spark, sample_data / "sf0.1", name)
        for name in ("documents", "labels")
    )
    scored_df = quality.evaluate_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    held_out_df = scored_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).selectExpr("quality", "int(kept) kept")
    pass_rates = dict(held_out_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_threshold_is_learned_from_labels(spark):
    texts = [
        *map(prose, range(200)),
        *(prose(n).upper().replace(" ", "## ") for n in range(8)),
    ]
    stats_df = quality.compute_rule_statistics(documents(spark, texts))
    labels = [
        *((n, int(n < 200)) for n in range(208)),
        (0, None),
        (None, 0),
        (1, 1),
        (999, 0),
    ]
    model = quality.fit(
        stats_df, spark.createDataFrame(labels, LABEL_SCHEMA), unlabelled_threshold=0
    )
    assert sorted(
        row.doc_id for row in model.judge(stats_df).filter("kept").collect()
    ) == [*range(200)]


@pytest.mark.parametrize(
    "texts, kept", [([], []), ([None], [False] * 3), ([prose(1)], [True] * 3)]
)
def test_handles_duplicates_conflicting_columns_and_empty_input(spark, texts, kept):
    labels_df = add_duplicates_and_conflicting_columns(
        spark.createDataFrame([(0, 1)], LABEL_SCHEMA)
    )
    assert [
        row.kept
        for row in quality.evaluate_quality(
            add_duplicates_and_conflicting_columns(documents(spark, texts)), labels_df
        ).collect()
    ] == kept
