"""Whitespace tokenization and word hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split a text column on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    hashes = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of the next item."""
    return mix64(prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + next_hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a text batch, dictionary-encoded to process distinct words once."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """The vocabulary index of each word."""
    owners: np.ndarray
    """The index of the text that each word belongs to."""
    counts: np.ndarray
    """The word count of each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_nonempty.all() else tokens.filter(is_nonempty)
        ).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in order of occurrence."""
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, vocabulary_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        values = np.asarray(vocabulary_values).astype(np.float64)[self.codes]
        return np.bincount(self.owners, values, len(self.counts)).astype(np.float64)
