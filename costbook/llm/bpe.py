"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Within each pre-token (a match of the split pattern), the adjacent token pair with the lowest merge
rank is merged, leftmost first, until no mergeable pair remains. Each task concatenates the distinct
pre-tokens in a slice of texts as linked lists of bytes and enqueues every pair by rank. Popping a
rank's bucket then applies that merge to all pre-tokens at once. Entries invalidated by an earlier
merge are deleted lazily (skipped when popped), so the runtime is nearly linear in the number of
bytes, even for a multi-megabyte pre-token.
"""

from __future__ import annotations

import base64
import itertools
import os
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    to_struct_array,
    make_arrow_udf,
    counts_to_offsets,
)
from costbook.llm.frames import make_unique_column_name
from costbook.llm.rank_queue import RankQueue
from costbook.llm.words import sanitize_text

# The pre-tokenisation pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Encode a whole batch at a time, because each distinct pre-token is merged once per slice.
ENCODING_SLICE_BYTES = BATCH_BYTES

_NONE = -1


def _build_new_unicode_pattern() -> str:
    """Build a pattern for letters and digits known to `regex` but not to Arrow's Unicode tables.

    `regex` supports a newer Unicode version than tiktoken. Treating its newest characters as
    unassigned keeps the token ids consistent with tiktoken's.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    matches = pa.array(regex.findall(r"[\p{L}\p{N}\uFFFD]", all_chars))
    return (
        "["
        + "".join(matches.filter(pc.invert(pc.utf8_is_alnum(matches))).to_pylist())
        + "]"
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary in which each token's id is also its merge rank."""

    pattern: str
    unassigned: str
    """Regex for characters that the split pattern must not treat as letters or digits."""
    spellings: pa.Array
    """Token bytes indexed by id; null for unused ids."""
    byte_ids: np.ndarray
    """Token id for each byte value."""
    pair_keys: np.ndarray
    """Sorted keys of all mergeable token pairs, followed by a sentinel greater than any key."""
    pair_ranks: np.ndarray

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, pair_ranks = zip(*pairs, (2**63 - 1, _NONE))
        id_to_token = {rank: token for token, rank in ranks.items()}
        return cls(
            pattern,
            _build_new_unicode_pattern(),
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()),
            np.array([ranks[bytes([value])] for value in range(256)], np.int32),
            np.array(pair_keys, np.int64),
            np.array(pair_ranks, np.int32),
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file of `<base64 token> <rank>` lines on the driver.

        Defaults to the multilingual vocabulary in the TOKENIZER_DIR directory.
        """
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls.from_ranks(ranks, pattern)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or -1 if it is not mergeable or either token is -1."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NONE
        )


class _BpeMerger:
    """Applies BPE merges to pre-tokens stored as doubly linked lists sharing a sentinel at -1."""

    def __init__(self, vocabulary: Vocabulary, pretokens: list[bytes]) -> None:
        self.rank_of = vocabulary.rank_of
        self.bounds = counts_to_offsets(
            np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        )
        self.token = vocabulary.byte_ids[
            np.frombuffer(b"".join([*pretokens, b"\0"]), np.uint8)
        ]
        self.token[_NONE] = _NONE
        nodes = np.arange(len(self.token), dtype=np.int32)
        self.before, self.after = nodes - 1, nodes + 1
        self.before[self.bounds] = self.after[self.bounds - 1] = _NONE
        self.queued_rank = np.full_like(nodes, _NONE)
        self.queue = RankQueue(len(vocabulary.spellings))
        self._enqueue(nodes)

    def _enqueue(self, nodes: np.ndarray) -> None:
        ranks = self.rank_of(self.token[nodes], self.token[self.after[nodes]])
        self.queued_rank[nodes] = ranks
        self.queue.push_each(ranks, nodes)

    def _without_overlaps(self, nodes: np.ndarray) -> np.ndarray:
        """Keep every other pair in each overlapping run (e.g. `aaaaa`), starting with the first."""
        overlaps = self.after[nodes[:-1]] == nodes[1:]
        if not overlaps.any():
            return nodes
        index = np.arange(len(nodes))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return nodes[(index - run_start) % 2 == 0]

    def _due_now(self, rank: int, candidates: np.ndarray) -> np.ndarray:
        """Return the nodes for which a batched merge is equivalent to merging sequentially.

        All non-overlapping candidates qualify unless a merge creates a lower-ranked pair, which
        must be merged before the next one in its pre-token. This never happens with trained ranks.
        """
        nodes = self._without_overlaps(candidates)
        pretoken_ids = self.bounds.searchsorted(nodes, "right")
        same_pretoken = np.append(False, pretoken_ids[1:] == pretoken_ids[:-1])
        if not same_pretoken.any():
            return nodes
        merged = np.full_like(nodes, rank)
        next_nodes = self.after[self.after[nodes]]
        left = np.where(
            np.roll(next_nodes, 1) == nodes, merged, self.token[self.before[nodes]]
        )
        new_ranks = self.rank_of(
            np.append(left, merged), np.append(merged, self.token[next_nodes])
        )
        if not ((new_ranks != _NONE) & (new_ranks < rank)).any():
            return nodes
        self.queue.push(rank, candidates)
        return nodes[~same_pretoken]

    def _merge(self, rank: int, nodes: np.ndarray) -> None:
        right_nodes = self.after[nodes]
        next_nodes = self.after[right_nodes]
        self.token[nodes] = rank
        self.token[right_nodes] = self.queued_rank[right_nodes] = _NONE
        self.after[nodes], self.before[next_nodes] = next_nodes, nodes
        prev_nodes = self.before[nodes]
        prev_nodes[1:][prev_nodes[1:] == nodes[:-1]] = _NONE
        self._enqueue(np.concatenate([nodes, prev_nodes]))

    def run(self) -> pa.ListArray:
        """Merge until the queue is empty and return the tokens of each pre-token."""
        while self.queue:
            rank, nodes = self.queue.pop()
            nodes = nodes[self.queued_rank[nodes] == rank]
            if len(nodes):
                self._merge(rank, self._due_now(rank, nodes))
        live_nodes = np.flatnonzero(self.token != _NONE)
        return to_list_array(
            self.token[live_nodes], np.diff(live_nodes.searchsorted(self.bounds))
        )


def _pre_tokenize(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[list[str]]:
    pattern = regex.compile(vocabulary.pattern)
    masked = pc.replace_substring_regex(
        texts, vocabulary.unassigned, "\N{REPLACEMENT CHARACTER}"
    )
    for text, masked_text in zip(texts.to_pylist(), masked.to_pylist()):
        if text == masked_text:
            yield pattern.findall(text)
        else:
            yield [
                text[match.start() : match.end()]
                for match in pattern.finditer(masked_text)
            ]


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text in a slice as a list of token ids."""
    pretoken_to_id: dict[str, int] = defaultdict(itertools.count().__next__)
    pretoken_ids = [
        np.fromiter(
            map(pretoken_to_id.__getitem__, pretokens), np.int32, len(pretokens)
        )
        for pretokens in _pre_tokenize(vocabulary, texts)
    ]
    merged = _BpeMerger(
        vocabulary, [pretoken.encode() for pretoken in pretoken_to_id]
    ).run()
    tokens = merged.take(np.concatenate(pretoken_ids))
    text_offsets = counts_to_offsets([len(ids) for ids in pretoken_ids])
    return pa.ListArray.from_arrays(tokens.offsets.take(text_offsets), tokens.values)


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of token ids in a slice to bytes."""
    flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
    masked_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
    )
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    return pc.binary_join(
        to_list_array(vocabulary.spellings.take(masked_ids), counts), b""
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a `token_ids` column that encodes the full text, without special tokens.

    Null or empty text yields an empty list. Rows are encoded independently, so duplicate rows get
    the same ids and empty input produces empty output.
    """
    encoder = make_arrow_udf(
        partial(encode_texts, vocabulary), "array<int>", ENCODING_SLICE_BYTES
    )
    return docs.withColumn("token_ids", encoder(sanitize_text(text_col)))


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Add a binary `decoded` column, which is valid UTF-8 if the ids encode a complete text.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """
    return df.withColumn(
        "decoded", make_arrow_udf(partial(decode_ids, vocabulary), "binary")(ids)
    )


def _round_trip(vocabulary: Vocabulary, packed: bool, texts: pa.Array) -> pa.Array:
    ids = encode_texts(vocabulary, texts)
    decoded = decode_ids(vocabulary, ids)
    if packed:
        ids = pa.array(
            [np.asarray(row.values, "<u4").tobytes() for row in ids], pa.binary()
        )
    return to_struct_array(token_ids=ids, decoded=decoded)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Combine `encode` and `decode` in one UDF, using one Python process per task instead of two.

    If `packed` is true, ids are serialised as little-endian uint32 for training data loaders.
    """
    schema = (
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
    )
    round_trip_udf = make_arrow_udf(
        partial(_round_trip, vocabulary, packed), schema, ENCODING_SLICE_BYTES
    )
    tmp_col = make_unique_column_name(docs, "both")
    cols = {name: F.col(tmp_col)[name] for name in ("token_ids", "decoded")}
    return (
        docs.withColumn(tmp_col, round_trip_udf(sanitize_text()))
        .withColumns(cols)
        .drop(tmp_col)
    )
