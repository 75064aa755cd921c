"""Multi-label toxicity classification with a chain of linear models over words and word prefixes.

Prefixes act as stems, so one feature covers all inflections of a word. A feature's value is its
count divided by the square root of the text's word count, so an isolated match in a long text has
little weight while frequent matches still have a lot.

Spark computes per-fold feature counts on a bounded sample of labelled rows and shortlists every
feature that any fold's model will use. The shortlist is uncapped and does not affect the models: it
only avoids collecting features that all of them would drop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.batches import (
    to_list_array,
    to_struct_array,
    make_arrow_udf,
    distinct,
    flat_map,
)
from costbook.llm.classifier_chain import (
    ClassifierChain,
    SparseMatrix,
    spherical_kmeans,
    log_ratio_lower_bound,
)
from costbook.llm.frames import (
    hash_sample,
    measured,
    deduplicate_by_id,
    make_unique_column_name,
)
from costbook.llm.words import TokenizedTexts, hash_strings, sanitize_text
from costbook.sources.scratch import materialize

STEM_LENGTHS = (3, 4, 5, 6, 8)

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"


def _word_features(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and a matrix of feature hashes.

    The matrix has one row per feature type and one column per vocabulary entry. A hash of 0 means
    the word is too short for that feature type.
    """
    words = TokenizedTexts.of(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    lengths = pc.utf8_length(normalized).to_numpy()
    hashes = [
        hash_strings(pc.binary_join_element_wise(normalized, "", " ")) * (lengths > 0)
    ]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        hashes.append(
            hash_strings(stems.dictionary)[stems.indices.to_numpy()]
            * (lengths >= length)
        )
    return words, np.array(hashes).view(np.int64)


def _count_features(texts: pa.Array, folds: pa.Array, *labels: pa.Array) -> dict:
    """Compute a batch's document frequencies per feature and fold, overall and by category."""
    words, hashes = _word_features(texts)
    features, codes = np.unique(hashes, return_inverse=True)
    pairs = distinct(
        (codes.reshape(hashes.shape)[:, words.codes] << 32 | words.owners).ravel()
    )
    text_idx = pairs & 0xFFFFFFFF
    keys, group_idx = np.unique(
        pairs - text_idx + folds.to_numpy()[text_idx], return_inverse=True
    )
    feature = features[keys >> 32]
    fold = keys & 0xFFFFFFFF
    counts = {"feature": feature, "fold": fold, "texts": np.bincount(group_idx)}
    for i, label in enumerate(labels):
        is_positive = label.to_numpy(zero_copy_only=False)[text_idx]
        counts[f"label_{i}"] = np.bincount(group_idx[is_positive], minlength=len(keys))
    return counts


def _select_informative_features(
    sizes: np.ndarray, features: pa.Array, *counts: pa.Array
) -> dict:
    """Select features that are predictive of any category, on all rows or with one fold held out.

    `counts` is ordered by fold: the overall document frequency, then one per category. `sizes` has
    one row per fold.
    """

    def get_training_counts(per_fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = per_fold.sum(axis=0, keepdims=True)
        splits = np.concatenate([total - per_fold, total])
        return splits[:, 1:], splits[:, :1] - splits[:, 1:]

    doc_freqs = np.array(counts).reshape(*sizes.shape, -1)
    scores = log_ratio_lower_bound(
        *get_training_counts(doc_freqs), *get_training_counts(sizes[..., None])
    )
    return {"feature": features.filter(scores.any(axis=(0, 1)))}


def _build_feature_matrix(shortlist: np.ndarray, texts: pa.Array) -> SparseMatrix:
    words, hashes = _word_features(texts)
    feature_idx = (
        pc.index_in(hashes.ravel(), pa.array(shortlist)).fill_null(-1).to_numpy()
    )
    columns = feature_idx.reshape(hashes.shape)[:, words.codes]
    type_idx, word_idx = np.nonzero(columns >= 0)
    cells, counts = np.unique(
        words.owners[word_idx] << 32 | columns[type_idx, word_idx], return_counts=True
    )
    values = counts / np.sqrt(words.counts[cells >> 32])
    return SparseMatrix(
        cells >> 32, cells & 0xFFFFFFFF, values, (len(texts), len(shortlist))
    )


def _build_feature_lists(shortlist: np.ndarray, texts: pa.Array) -> pa.Array:
    features = _build_feature_matrix(shortlist, texts)
    entries = to_struct_array(
        column=features.columns.astype(np.int32), value=features.values
    )
    return to_list_array(entries, np.bincount(features.rows, minlength=len(texts)))


def _shortlist(examples: DataFrame, labels: Sequence[str], folds: int) -> np.ndarray:
    """Collect the hashes of all features that pass `_select_informative_features`."""
    count_cols = ["texts", *labels]
    sizes = np.zeros((folds, len(count_cols)), np.int64)
    fold_totals = examples.groupBy("fold").agg(F.count("*"), *map(F.count_if, labels))
    for fold, *totals in fold_totals.collect():
        sizes[fold] = totals
    schema = ", ".join(f"{name} bigint" for name in ["feature", "fold", *count_cols])
    sorted_examples = examples.select("text", "fold", *labels).sortWithinPartitions(
        "fold"
    )
    sums = (
        F.expr(f"sum(IF(fold = {n}, {name}, 0))")
        for n in range(folds)
        for name in count_cols
    )
    doc_freqs = (
        flat_map(sorted_examples, _count_features, schema).groupBy("feature").agg(*sums)
    )
    selected = flat_map(
        doc_freqs.filter("feature != 0"),
        partial(_select_informative_features, sizes),
        "feature bigint",
    )
    return distinct(selected.toArrow()["feature"].to_numpy())


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted classifier chain and its selected features."""

    categories: tuple[str, ...]
    shortlist: np.ndarray
    chain: ClassifierChain
    out_of_fold_accuracy: dict[str, float]

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        predicted = self.chain.predict(_build_feature_matrix(self.shortlist, texts))
        return to_list_array(
            np.column_stack(predicted).ravel(), np.full(len(texts), len(predicted))
        )

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score the full text, adding a probability `p_<category>` and a boolean `<category>`.

        A null or empty text scores the same as a text with no informative features. Rows are scored
        independently, so duplicates get identical results and empty input gives empty output. A
        model fitted on no rows predicts 0.5, which does not exceed the default threshold.
        """
        scores_col = make_unique_column_name(docs, "scores")
        scored = docs.withColumn(
            scores_col,
            make_arrow_udf(self._probabilities, "array<double>")(sanitize_text()),
        )
        output_cols = {
            f"p_{name}": F.col(scores_col)[i] for i, name in enumerate(self.categories)
        }
        output_cols |= {
            name: output_cols[f"p_{name}"] > threshold for name in self.categories
        }
        return scored.withColumns(output_cols).drop(scores_col)


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return `doc_id`, `text` and the category columns for documents labelled in every category."""
    complete_labels = deduplicate_by_id(labels.select("doc_id", *categories).dropna())
    return docs.select("doc_id", "text").join(measured(complete_labels), "doc_id")


def fit(
    examples: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    kinds: int = 0,
    folds: int = 5,
    penalty: float = 0.001,
) -> ToxicityModel:
    """Fit a classifier chain over `categories`, in order, on at most `max_rows` labelled texts.

    `examples` has `doc_id`, `text` and a boolean or 0/1 column per category; rows with a null label
    are ignored. Identical texts are assigned to the same fold to prevent data leakage.

    Datasets often have only a `toxic` label. In that case, set `kinds` to group the last category's
    positive examples into that many clusters by their informative features. The cluster labels are
    prepended to the chain as `kind_1`, `kind_2` and so on.
    """
    examples = examples.dropna(subset=list(categories))
    sampled_ids = hash_sample(examples.select("doc_id").distinct(), max_rows, "doc_id")
    labels = [f"label_{i}" for i in range(len(categories))]
    sample = materialize(
        deduplicate_by_id(
            examples.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        ).select(
            "doc_id",
            sanitize_text().alias("text"),
            F.pmod(F.xxhash64(sanitize_text()), F.lit(folds)).alias("fold"),
            *(
                F.col(name).cast("boolean").alias(label)
                for name, label in zip(categories, labels)
            ),
        )
    )
    shortlist = _shortlist(sample, labels, folds)
    features_udf = make_arrow_udf(
        partial(_build_feature_lists, shortlist),
        "array<struct<column: int, value: double>>",
    )
    table = (
        sample.select("doc_id", features_udf("text").alias("features"), "fold", *labels)
        .toArrow()
        .sort_by("doc_id")
    )

    feature_lists = table["features"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    features = SparseMatrix(rows, columns, values, (len(table), len(shortlist)))
    targets = np.column_stack([table[label].to_numpy() for label in labels])
    targets = np.column_stack(
        [spherical_kmeans(features, targets[:, -1], kinds), targets]
    )
    chain, oof_probs = ClassifierChain.fit(
        features, targets, table["fold"].to_numpy(), penalty, kinds
    )
    names = (*(f"kind_{i + 1}" for i in range(kinds)), *categories)
    accuracy = ((oof_probs > 0.5) == targets).sum(axis=0) / max(len(table), 1)
    return ToxicityModel(names, shortlist, chain, dict(zip(names, accuracy.tolist())))
