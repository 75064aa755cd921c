"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Each text is tokenised into ASCII-lowercased words followed by an end token, which also serves as
the history of the first word. A token's probability starts from its relative frequency, with unseen
words given a count of one, and is then interpolated with the estimate for each longer history:

    P(w | h) = trust * count(h w) / count(h) + (1 - trust) * P(w | shorter h)
    trust = max_trust * count(h) / (count(h) + half_trust_count)

Counts are read with repeated membership probes. Each n-gram's count is capped by the counts of its
(n - 1)-token prefix and suffix, which corrects most false positives.

The filter stores every training n-gram, including singletons. Training texts can be scored
leave-one-out by subtracting the occurrence being scored from each count at lookup time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from costbook.llm.batches import (
    to_list_array,
    flat_map,
    counts_to_offsets,
    positions_within_runs,
)
from costbook.llm.bloom import (
    UNRESOLVED_LEVEL,
    HeadFilters,
    LogFrequencyFilter,
    expected_count,
)
from costbook.llm.frames import BROADCAST_BYTES, pack_other_columns
from costbook.llm.words import TokenizedTexts, chain, hash_strings, sanitize_text

NGRAMS_PER_SHARD = 2**22


@dataclass(frozen=True)
class NGramConfig:
    """N-gram order and interpolation parameters for a language model."""

    order: int = 3
    max_trust: float = 0.4
    half_trust_count: float = 100.0

    def _keys(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's padded length and the keys of the n-grams ending at each position.

        Position 0 is the boundary token before the first word.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        lengths = words.counts + 2
        tokens = np.repeat(hash_strings(pa.array([""])), counts_to_offsets(lengths)[-1])
        tokens[np.arange(len(words.codes)) + 2 * words.owners + 1] = words.hashes()
        keys = [tokens]
        while len(keys) < self.order:
            keys.append(chain(np.roll(keys[-1], 1), tokens))
        return lengths, keys

    def occurrences(self, texts: pa.Array) -> np.ndarray:
        """Return one hash key per n-gram occurrence, across all orders."""
        lengths, keys = self._keys(texts)
        positions = positions_within_runs(lengths)
        return np.concatenate(
            [
                ngrams[positions >= max(history_len, 1)]
                for history_len, ngrams in enumerate(keys)
            ]
        )

    def ask(
        self, heads: HeadFilters, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Look up a batch's n-grams in the head filters.

        Return the unresolved n-gram keys and the batch with `text` replaced by frequency levels.
        """
        lengths, keys = self._keys(batch["text"])
        state = batch.drop_columns("text")
        pending_keys = []
        is_rare = np.zeros(len(keys[0]), bool)
        for history_len, ngrams in enumerate(keys):
            to_probe = np.flatnonzero(~(is_rare | np.roll(is_rare, 1)))
            unique = pa.array(ngrams[to_probe]).dictionary_encode()
            levels = np.full(len(ngrams), UNRESOLVED_LEVEL, np.uint8)
            levels[to_probe] = heads.levels(unique.dictionary.to_numpy())[
                unique.indices.to_numpy()
            ]
            is_rare = levels == UNRESOLVED_LEVEL
            pending_keys.append(ngrams[is_rare])
            state = state.append_column(
                f"levels_{history_len}", to_list_array(levels, lengths)
            )
        return np.concatenate(pending_keys), state

    def conclude(
        self, tokens: int, state: pa.RecordBatch, resolved: np.ndarray
    ) -> pa.RecordBatch:
        """Fill in the levels that `ask` left unresolved and return `kept` and `score` per row."""
        level_columns = state.columns[-self.order :]
        levels = np.array([column.flatten().to_numpy() for column in level_columns])
        levels[levels == UNRESOLVED_LEVEL] = resolved
        lengths = pc.list_value_length(level_columns[0]).to_numpy()
        positions = positions_within_runs(lengths)
        is_training = np.repeat(
            state["trained_on"].to_numpy(zero_copy_only=False), lengths
        )
        count_by_level = np.minimum(expected_count(np.arange(UNRESOLVED_LEVEL)), tokens)
        counts_by_order = (
            np.maximum(count_by_level.take(row) - is_training, 0) for row in levels
        )

        counts = next(counts_by_order)
        probs = np.maximum(counts, 1) / (tokens + 2 - is_training)
        for history_len, raw_counts in enumerate(counts_by_order, 1):
            history_counts = np.roll(counts, 1) * (positions >= history_len)
            counts = np.minimum(np.minimum(history_counts, counts), raw_counts)
            probs += (
                self.max_trust
                * (counts - history_counts * probs)
                / (history_counts + self.half_trust_count)
            )
        scores = np.add.reduceat(
            np.log10(probs) * (positions > 0), counts_to_offsets(lengths)[:-1]
        )
        return pa.record_batch({"kept": state["kept"], "score": scores})


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Quantised n-gram counts for a training corpus whose total token count is `tokens`."""

    ngrams: NGramConfig
    counts: LogFrequencyFilter
    tokens: int

    def score(self, docs: DataFrame, trained_on: Column | bool = False) -> DataFrame:
        """Replace `text` with `score`, the log10 probability of the full, untruncated text.

        Rows where `trained_on` is true are scored leave-one-out, so an n-gram whose only occurrence
        is the one being scored counts as unseen. Rows where it is false or null use full counts.

        Null or empty text is scored as a single end token. Rows are scored independently, including
        duplicates and rows without an id. Empty input produces empty output.
        """
        input_df = docs.select(
            pack_other_columns(docs, "text", "score"),
            F.lit(trained_on).eqNullSafe(True).alias("trained_on"),
            sanitize_text().alias("text"),
        )
        output_schema = StructType([input_df.schema["kept"]]).add("score", DoubleType())
        score_batch = partial(self.ngrams.conclude, self.tokens)
        scored_df = self.counts.consult(
            input_df, self.ngrams.ask, score_batch, output_schema
        )
        return scored_df.select("kept.*", "score")


def _count_tokens(texts: pa.Array) -> dict:
    trimmed = pc.ascii_trim_whitespace(texts)
    num_words = len(pc.ascii_split_whitespace(trimmed).flatten())
    return {"tokens": [num_words + np.count_nonzero(pc.binary_length(trimmed))]}


def train(
    docs: DataFrame,
    config: NGramConfig = NGramConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> LanguageModel:
    """Train a model by counting all n-grams into a Bloom filter sized for the corpus.

    Scoring broadcasts the most frequent n-grams, up to `broadcast_bytes`.

    Duplicate rows are counted each time. An empty corpus gives every token a probability of 0.5.
    """
    texts = docs.select(sanitize_text().alias("text"))
    tokens = (
        flat_map(texts, _count_tokens, "tokens bigint").agg(F.sum("tokens")).first()[0]
        or 0
    )
    num_shards = 1 + tokens * config.order // NGRAMS_PER_SHARD
    counts = LogFrequencyFilter.count(
        texts, config.occurrences, num_shards, broadcast_bytes
    )
    return LanguageModel(config, counts, tokens)
