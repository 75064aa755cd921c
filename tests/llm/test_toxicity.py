"""Test the toxicity classifier chain on held-out rows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costbook.llm import classifier_chain, queries, toxicity
from costbook.llm.classifier_chain import (
    ClassifierChain,
    SparseMatrix,
    log_ratio_lower_bound,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_duplicates_and_conflicting_columns,
    make_document_table,
    documents,
    prose,
)


def _to_sparse(dense):
    rows, columns = np.nonzero(dense)
    return SparseMatrix(rows, columns, dense[rows, columns].astype(float), dense.shape)


def test_later_models_use_earlier_probabilities_as_features():
    features = np.random.default_rng(0).random((2000, 2)) < 0.4
    labels = np.column_stack([features[:, 0], features[:, 1] & ~features[:, 0]])
    chain, oof_probs = ClassifierChain.fit(
        _to_sparse(features), labels, np.arange(2000) % 5, penalty=0.01
    )
    assert ((oof_probs > 0.5) == labels).all()
    assert chain.links[1][2] < 0


def test_out_of_fold_probabilities_have_no_label_leakage():
    folds = np.arange(500) % 5
    label = (folds == 0) & (np.arange(500) < 200)
    features = _to_sparse(label[:, None])
    chain, oof_probs = ClassifierChain.fit(
        features, label[:, None], folds, penalty=0.01
    )
    assert (
        chain.predict(features)[0][label].min() > 0.9 and oof_probs[label].max() < 0.1
    )


def _reference_logistic_probabilities(
    features, previous_oof_probs, label, train_mask, penalty
):
    """Fit a logistic regression on dense matrices using Newton's method.

    Return a function that predicts probabilities for all rows.
    """
    class_masks = train_mask & label, train_mask & ~label
    scale = log_ratio_lower_bound(
        *((features[mask] > 0).sum(axis=0) for mask in class_masks),
        *map(np.sum, class_masks),
    )
    inputs = np.column_stack(
        [features * scale, *previous_oof_probs, np.ones(len(label))]
    )[train_mask]
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * probs * (1 - probs) @ inputs + penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - label[train_mask]) + penalty * weights
        )

    def predict(previous_probs):
        margins = (
            np.column_stack([features * scale, *previous_probs, np.ones(len(label))])
            @ weights
        )
        return 1 / (1 + np.exp(-margins))

    return predict


def test_chain_matches_dense_reference(monkeypatch):
    monkeypatch.setattr(classifier_chain, "_TOLERANCE", 1e-14)
    rng = np.random.default_rng(0)
    features = rng.random((900, 30)) * (rng.random((900, 30)) < 0.06)
    clean_labels = np.column_stack(
        [features[:, :3].any(axis=1), features[:, 2:6].any(axis=1)]
    )
    labels = clean_labels ^ (rng.random(clean_labels.shape) < 0.03)
    folds = np.arange(900) % 3
    chain, oof_probs = ClassifierChain.fit(
        _to_sparse(features), labels, folds, penalty=1
    )

    expected_oof, expected_probs = [], []
    for label in labels.T:
        expected_probs.append(
            _reference_logistic_probabilities(
                features, expected_oof, label, folds >= 0, 1
            )(expected_probs)
        )
        fold_models = [
            _reference_logistic_probabilities(
                features, expected_oof, label, folds != n, 1
            )
            for n in range(3)
        ]
        expected_oof.append(
            np.choose(folds, [model(expected_oof) for model in fold_models])
        )
    assert np.abs(oof_probs.T - expected_oof).max() < 1e-5
    assert (
        np.abs(np.array(chain.predict(_to_sparse(features))) - expected_probs).max()
        < 1e-5
    )


def test_feature_selection_is_uncapped_and_does_not_change_model(spark, monkeypatch):
    # Synthetic toxic vocabulary with thousands of distinct words.
    toxic_texts = [
        " ".join(map(chr, range(start, start + 1200))) for start in (0x5000, 0x6000)
    ]
    texts = [
        f"{prose(n, 10)} {toxic_texts[n < 6] if n < 15 else ''}" for n in range(200)
    ]
    docs_df = documents(spark, texts).selectExpr("*", "doc_id < 15 AS toxic")
    model = toxicity.fit(docs_df, ["toxic"], kinds=2)
    all_features = np.setdiff1d(toxicity._word_features(pa.array(texts))[1], [0])
    monkeypatch.setattr(toxicity, "_shortlist", lambda *_: all_features)
    full_model = toxicity.fit(docs_df, ["toxic"], kinds=2)
    assert 2400 <= len(model.shortlist) < len(all_features)
    assert model.out_of_fold_accuracy == full_model.out_of_fold_accuracy
    for actual, expected in zip(model.chain.links, full_model.chain.links):
        assert actual[actual != 0] == pytest.approx(
            expected[expected != 0], rel=1e-3, abs=1e-6
        )


def test_query_matches_held_out_labels(spark, sample_data, data_dir):
    docs, labels = (
        pq.read_table(sample_data / "sf0.1" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    rows_by_id = collect_by_id(
        queries.toxicity_scores(spark, data_dir(documents=docs, labels=labels[:3000]))
    )
    flagged = np.array(
        [rows_by_id[n].toxic for n in labels["doc_id"][3000:].to_pylist()]
    )
    is_toxic = labels["toxic"][3000:].to_numpy() == 1
    assert flagged[is_toxic].mean() > 0.88 and flagged[~is_toxic].mean() < 0.01


def test_distinguishes_toxicity_categories(spark, data_dir):
    # The toxic phrases are synthetic, including an invented word representing a coded slur.
    suffixes = [
        "",
        "",
        "",
        " You IDIOT, idiot!",
        " Such scum, scum.",
        " Zorblings, zorblingen.",
    ]
    texts = [
        *(prose(n) + suffixes[n % 6] for n in range(246)),
        *EDGE_CASE_TEXTS,
        prose(1, 60_000),
    ]
    labels = pa.table(
        {
            "doc_id": [*range(240), 240, None],
            "toxic": [*(int(n % 6 > 2) for n in range(240)), None, 1],
        }
    )
    rows_by_id = collect_by_id(
        queries.toxicity_scores(
            spark, data_dir(documents=make_document_table(texts), labels=labels)
        )
    )
    assert [n for n in range(240, len(texts)) if rows_by_id[n].toxic] == [243, 244, 245]
    category_flags = [
        [rows_by_id[n][f"p_kind_{kind}"] > 0.5 for kind in (1, 2, 3)]
        for n in (243, 244, 245)
    ]
    assert sorted(category_flags, reverse=True) == np.eye(3, dtype=bool).tolist()


@pytest.mark.parametrize("texts", [[], ["harmless words"]])
def test_handles_duplicates_conflicting_columns_and_empty_input(spark, texts):
    docs_df = add_duplicates_and_conflicting_columns(
        documents(spark, texts)
    ).selectExpr("*", "0 AS toxic", "'x' AS p_toxic")
    model = toxicity.fit(docs_df, ["toxic"])
    assert [(row.toxic, row.scores) for row in model.predict(docs_df).collect()] == [
        (False, "theirs")
    ] * 3 * len(texts)
    assert not model.predict(documents(spark, [None])).first().toxic
