"""Quality filtering with an isolation forest on rule statistics and a label-calibrated threshold.

Two fixed rules reject texts that are too short or too repetitive. An unsupervised isolation forest
scores the remaining texts for anomalies, which catches low-quality content that no explicit rule
covers. Labels are used only to calibrate the anomaly score threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.llm.batches import (
    to_struct_array,
    make_arrow_udf,
    distinct,
    counts_to_offsets,
)
from costbook.llm.frames import hash_sample
from costbook.llm.isolation_forest import IsolationForest
from costbook.llm.words import TokenizedTexts, chain, mix64, sanitize_text
from costbook.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_wordlike",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# The forest uses ratios as features so that length alone is not anomalous. Repetition is left to
# the base rules: below their limit, a text can be fixed by deduplicating its lines.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_wordlike", "n_words"),
)
_SCORE_STEPS = 10_000


def _count_character_classes(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Count the characters of each class in every vocabulary word."""
    code_points = np.frombuffer(
        "".join(vocabulary.to_pylist()).encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    offsets = counts_to_offsets(pc.utf8_length(vocabulary).to_numpy())
    counts = {"word_chars": np.diff(offsets)}
    predicates = {
        "n_symbols": SYMBOLS.__contains__,
        "n_letters": str.isalpha,
        "n_capitals": str.isupper,
    }
    for name, predicate in predicates.items():
        lookup = np.zeros(alphabet.max(initial=0) + 1, bool)
        lookup[alphabet] = [predicate(chr(code_point)) for code_point in alphabet]
        counts[name] = np.diff(counts_to_offsets(lookup[code_points])[offsets])
    return counts


def _count_repeated_trigram_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    trigram_hashes = mix64(words.owners[starts].astype(np.uint64))
    for offset in range(3):
        trigram_hashes = chain(
            trigram_hashes, words.codes[starts + offset].astype(np.uint64) + 1
        )
    order = np.argsort(trigram_hashes)
    ties = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    repeated = starts[order[np.append(ties, ties + 1)]]
    covered = distinct(np.concatenate([repeated, repeated + 1, repeated + 2]))
    return np.bincount(words.owners[covered], minlength=len(words.counts))


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_indices = pc.list_parent_indices(lines).to_numpy()[non_blank]
    distinct_keys = distinct(
        text_indices << 32
        | lines.flatten().dictionary_encode().indices.to_numpy()[non_blank]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts)),
    }


def _compute_rule_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    vocab_stats = _count_character_classes(words.vocabulary)
    min_letters = np.maximum(vocab_stats["word_chars"] - 1, 1)
    vocab_stats["n_wordlike"] = vocab_stats["n_letters"] >= min_letters
    stats = {
        name: words.total(counts).astype(np.int64)
        for name, counts in vocab_stats.items()
    }
    stats |= _count_lines(texts) | {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_trigram_words(words),
    }
    return to_struct_array(**{name: stats[name] for name in STATISTICS})


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and these counts over its full text (all 0 if null or blank).

    - `n_words` and `word_chars`: words and the code points they contain
    - `n_symbols` (characters in SYMBOLS), `n_letters` and `n_capitals`
    - `n_wordlike`: words with at least one letter and at most one non-letter
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words in repeated trigrams, including the first occurrence
    """
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    statistics_udf = make_arrow_udf(_compute_rule_statistics, f"struct<{fields}>")
    return docs.select("doc_id", F.inline(F.array(statistics_udf(sanitize_text()))))


@dataclass(frozen=True)
class BaseRules:
    """Length and repetition limits that a text must meet regardless of its anomaly score."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        words = F.col("n_words")
        repeats = F.col("n_repeat_words")
        return (words < self.min_words) | (
            100 * repeats > self.max_repeat_percent * words
        )


def _ratio_features() -> list[Column]:
    return [
        F.zeroifnull(F.try_divide(numerator, denominator)).alias(
            f"{numerator}_per_{denominator}"
        )
        for numerator, denominator in _RATIO_FEATURES
    ]


def _forest_scores(forest: IsolationForest, *ratios: pa.Array) -> pa.Array:
    return pa.array(
        forest.score(np.column_stack([ratio.to_numpy() for ratio in ratios]))
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    return make_arrow_udf(partial(_forest_scores, forest), "double")(*_ratio_features())


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted quality filter that can be applied to the rule statistics of any corpus."""

    rules: BaseRules
    forest: IsolationForest
    threshold: float

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add `base_failed`, `anomaly_score` and `kept` to rule statistics."""
        scored = statistics.withColumns(
            {
                "base_failed": self.rules.failed(),
                "anomaly_score": _anomaly_score(self.forest),
            }
        )
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly_score") < self.threshold)
        )


def _calibrate_threshold(
    forest: IsolationForest, labelled: DataFrame, fallback: float
) -> float:
    """Return the midpoint of the widest threshold range with the fewest misclassified rows."""
    binned = labelled.select(
        F.floor(_anomaly_score(forest) * _SCORE_STEPS).alias("step"), "good"
    )
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for score_bin, is_good, count in binned.groupBy("step", "good").count().collect():
        histogram[int(is_good), score_bin] = count
    bad_counts, good_counts = histogram
    if not bad_counts.any() or not good_counts.any():
        return fallback
    errors = (
        counts_to_offsets(bad_counts)
        + good_counts.sum()
        - counts_to_offsets(good_counts)
    )
    best_bins = np.flatnonzero(errors == errors.min())
    widest_range = max(
        np.split(best_bins, np.flatnonzero(np.diff(best_bins) > 1) + 1), key=len
    )
    return float(widest_range.mean() / _SCORE_STEPS)


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    trees: int = 300,
    tree_rows: int = 64,
    unlabelled_threshold: float = 0.6,
    seed: int = 0,
) -> QualityModel:
    """Fit a forest on rows that pass the base rules and calibrate it on the labelled ones.

    `labels` has `doc_id` and `quality` (1 good, 0 bad, null ignored) and is not deduplicated. Trees
    are subsampled from a uniform sample of at most `trees * tree_rows` rows of statistics. Small
    subsamples keep common kinds of low-quality text from scoring as normal. The threshold falls
    back to `unlabelled_threshold` unless both classes have labels.
    """
    passing = statistics.filter(~rules.failed())
    sample = hash_sample(passing, trees * tree_rows, "doc_id", *STATISTICS, F.lit(seed))
    features = np.array(sample.select(*_ratio_features()).collect()).reshape(
        -1, len(_RATIO_FEATURES)
    )
    forest = IsolationForest.fit(features, trees, tree_rows, seed)
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("boolean").alias("good")
    ).dropna()
    return QualityModel(
        rules,
        forest,
        _calibrate_threshold(
            forest, passing.join(valid_labels, "doc_id"), unlabelled_threshold
        ),
    )


def evaluate_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Return each row's rule statistics with `base_failed`, `anomaly_score` and `kept`.

    Texts are read once, and `fit_kwargs` are passed to `fit`. Null or empty texts fail the base
    rules. Identical texts get identical results, including in duplicate rows and rows with a null
    id. If fewer than two texts pass the base rules, every score is 0.5. Empty input produces empty
    output, and other columns are ignored.
    """
    statistics = materialize(compute_rule_statistics(docs))
    return fit(statistics, labels, **fit_kwargs).judge(statistics)
