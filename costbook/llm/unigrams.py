"""Exact unigram scoring with add-one smoothing, the baseline for the approximate n-gram model.

Tokenization matches `language_model`, with the empty string as the end token. The vocabulary grows
with the corpus, so only its head, a bounded set of the most frequent tokens, is broadcast. This
scores most tokens, including all hot keys, without a shuffle. The remaining tail tokens are joined
to the full vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costbook.llm.batches import BATCH_BYTES, to_list_array, flat_map, iter_text_slices
from costbook.llm.frames import pack_other_columns
from costbook.llm.words import TokenizedTexts, sanitize_text
from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize

HEAD_WORDS = 2**18
_HEAD_WORD_BYTES = 64
_END_TOKEN = ""
_HEAD_SCORE_SCHEMA = "n_tokens bigint, known bigint, logs double, rest array<string>"
_SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    end_offsets = np.cumsum(words.counts)
    return TokenizedTexts(
        pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, end_offsets, len(words.vocabulary)),
        np.insert(words.owners, end_offsets, np.arange(len(texts))),
        words.counts + 1,
    )


def _partial_counts(texts: pa.Array) -> dict:
    tokens = _tokenize(texts)
    return {"token": tokens.vocabulary, "occurrences": np.bincount(tokens.codes)}


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct `token` in the texts with its total `occurrences`."""
    counts = flat_map(
        docs.select(sanitize_text()),
        _partial_counts,
        "token string, occurrences bigint",
        BATCH_BYTES,
    )
    return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def _most_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short tokens, using a histogram to avoid a sort."""
    short_tokens = counts.filter(F.octet_length("token") <= _HEAD_WORD_BYTES)
    bucket = F.floor(4 * F.log2("occurrences"))
    for cutoff, n_tokens in sorted(
        short_tokens.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= n_tokens
        if limit < 0:
            return short_tokens.filter(bucket > cutoff).toArrow()
    return short_tokens.toArrow()


def _score_head_tokens(head: pa.Table, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute per-row partial scores for tokens in `head`, returning unmatched tokens in `rest`."""
    tokens = _tokenize(batch["text"])
    matched_counts = head["occurrences"].take(
        pc.index_in(tokens.vocabulary, head["token"])
    )
    head_counts = matched_counts.fill_null(0).to_numpy()
    tail_idx = np.flatnonzero((head_counts == 0)[tokens.codes])
    tail_tokens = tokens.vocabulary.take(tokens.codes[tail_idx])
    return pa.record_batch(
        {
            "kept": batch["kept"],
            "n_tokens": tokens.counts,
            "known": tokens.total(head_counts > 0).astype(np.int64),
            "logs": tokens.total(np.log10(head_counts + 1)),
            "rest": to_list_array(
                tail_tokens, np.bincount(tokens.owners[tail_idx], minlength=len(batch))
            ),
        }
    )


def score_by_unigrams(
    docs: DataFrame, counts: DataFrame, head_words: int = HEAD_WORDS
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    The score is the sum of log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's
    frequency in `counts`, N is the total token count and V is the vocabulary size. A null or empty
    text consists of just the end token. Rows are scored independently, including duplicates, and
    empty input gives empty output. Other columns are preserved.
    """
    counts = materialize(counts)
    total, vocab_size = counts.agg(
        F.zeroifnull(F.sum("occurrences")), F.count("*")
    ).first()
    head = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_tokens(counts, head_words)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_head_tokens(head.value, batch) for batch in iter_text_slices(batches)
        )

    packed = docs.select(
        pack_other_columns(docs, "text", *_SCORE_COLUMNS), sanitize_text().alias("text")
    )
    schema = StructType(
        [packed.schema["kept"], *StructType.fromDDL(_HEAD_SCORE_SCHEMA)]
    )
    head_scores = packed.mapInArrow(score_partition, schema)
    indexed_scores = materialize(
        head_scores.withColumn("row", F.monotonically_increasing_id())
    )

    tail_tokens = indexed_scores.select("row", F.explode("rest").alias("token"))
    tail_counts = lookup_join(tail_tokens, counts, ["token"], "inner")
    tail_scores = tail_counts.groupBy("row").agg(
        F.expr("count(*) AS rare"), F.expr("sum(log10(occurrences + 1)) AS rare_logs")
    )
    return indexed_scores.join(tail_scores, "row", "left").selectExpr(
        "kept.*",
        "n_tokens",
        "known + coalesce(rare, 0) AS n_known",
        f"{total}L AS train_tokens",
        f"logs + coalesce(rare_logs, 0) - n_tokens * log10({total + vocab_size + 1}L) AS base_score",
    )
