"""Count tokens per field or section by mapping token offsets onto character spans.

Encoding each section separately gives counts that do not add up to the model's input length,
because tokens can cross section boundaries. Instead, each document is encoded once and its token
spans are interval-joined to its section spans. Both are in the same row and the tokens are sorted,
so the join is a binary search within the task and needs no shuffle.

A token that crosses a boundary is allocated by one of these rules:

- `first`: to the first section it overlaps.
- `largest`: to the section with the largest character overlap; ties go to the first section.
- `proportional`: to all sections it overlaps, in proportion to the character overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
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
    counts_to_offsets,
    positions_within_runs,
    split_by_size,
)
from costbook.llm.bpe import ENCODING_SLICE_BYTES, Vocabulary, encode_texts
from costbook.llm.words import sanitize_text

ATTRIBUTION_RULES = ("first", "largest", "proportional")
SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"

_ATTRIBUTION_TYPE = """struct<doc_tokens: bigint, unattributed_tokens: bigint, sections: array<struct<
    name: string, start: bigint, end: bigint, n_tokens: double, n_crossing: bigint>>>"""
_JOIN_BATCH_BYTES = 2**18


def with_field_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Add `text` (the fields joined by `separator`) and `sections` (the span of each field).

    Null fields are treated as empty strings. Separators are not part of any section.
    """
    values = [sanitize_text(field) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        sections.append(F.struct(F.lit(field), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return df.withColumns(
        {
            "text": F.concat_ws(separator, *values),
            "sections": F.array(*sections).cast(SECTIONS_TYPE),
        }
    )


def _paragraph_spans(separator: str, texts: pa.Array) -> pa.Array:
    paragraphs = pc.split_pattern(texts, separator)
    counts = pc.list_value_length(paragraphs).to_numpy()
    lengths = pc.utf8_length(paragraphs.flatten()).to_numpy() + np.int64(len(separator))
    lengths[counts_to_offsets(counts)[1:] - 1] -= len(separator)
    starts = counts_to_offsets(lengths)[:-1]
    starts = starts - np.repeat(starts[counts_to_offsets(counts)[:-1]], counts)
    names = pc.if_else(positions_within_runs(counts) == 0, "lead", "body")
    return to_list_array(
        to_struct_array(name=names, start=starts, end=starts + lengths), counts
    )


def with_paragraph_sections(docs: DataFrame, separator: str = "\n") -> DataFrame:
    """Add `sections` with one span per paragraph, covering the whole text.

    The first span is named `lead` and the rest `body`. Each includes its trailing separator.
    """
    paragraph_spans_udf = make_arrow_udf(
        partial(_paragraph_spans, separator), SECTIONS_TYPE
    )
    return docs.withColumn("sections", paragraph_spans_udf(sanitize_text()))


def _character_spans(
    token_bytes: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return token spans in the concatenated texts, expanded to whole UTF-8 characters."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80)
    byte_offsets = counts_to_offsets(token_bytes)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _shares(
    rule: str, token_idx: np.ndarray, overlap: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the fraction of the token allocated to the section for each token-section match."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    order = np.lexsort(
        (start, -overlap, token_idx) if rule == "largest" else (start, token_idx)
    )
    shares = np.zeros(len(token_idx))
    shares[order] = np.diff(token_idx[order], prepend=-1) > 0
    return shares


def _join_spans(
    rule: str,
    token_bytes: np.ndarray,
    texts: pa.Array,
    token_ids: pa.ListArray,
    sections: pa.ListArray,
) -> pa.Array:
    token_start, token_end = _character_spans(
        token_bytes[token_ids.flatten().to_numpy()], texts
    )
    n_sections = pc.list_value_length(sections).fill_null(0).to_numpy()
    n_chars = pc.utf8_length(texts).to_numpy()
    name, start, end = sections.flatten().flatten()
    valid = pc.and_(start.is_valid(), end.is_valid()).to_numpy(zero_copy_only=False)
    text_length = np.repeat(n_chars, n_sections)
    offset = np.repeat(counts_to_offsets(n_chars)[:-1], n_sections)
    start = np.clip(start.fill_null(0).to_numpy() * valid, 0, text_length)
    end = np.clip(end.fill_null(0).to_numpy() * valid, start, text_length)

    first_token = token_end.searchsorted(offset + start, "right")
    n_overlapping = np.where(
        end > start, token_start.searchsorted(offset + end) - first_token, 0
    )
    section_idx = np.repeat(np.arange(len(n_overlapping)), n_overlapping)
    token_idx = first_token[section_idx] + positions_within_runs(n_overlapping)
    overlap = np.minimum(token_end[token_idx], (offset + end)[section_idx])
    overlap -= np.maximum(token_start[token_idx], (offset + start)[section_idx])

    match_counts = np.bincount(token_idx, minlength=len(token_start))
    is_shared = match_counts[token_idx] > 1
    shares = np.ones(len(token_idx))
    shares[is_shared] = _shares(
        rule, token_idx[is_shared], overlap[is_shared], start[section_idx[is_shared]]
    )
    crosses_boundary = overlap < (token_end - token_start)[token_idx]
    attributed = to_struct_array(
        name=name,
        start=start,
        end=end,
        n_tokens=np.bincount(section_idx, shares, len(n_overlapping)).astype(
            np.float64
        ),
        n_crossing=np.bincount(
            section_idx[crosses_boundary], minlength=len(n_overlapping)
        ),
    )
    token_offsets = counts_to_offsets(pc.list_value_length(token_ids).to_numpy())
    return to_struct_array(
        doc_tokens=np.diff(token_offsets),
        unattributed_tokens=np.diff(
            counts_to_offsets(match_counts == 0)[token_offsets]
        ),
        sections=to_list_array(attributed, n_sections),
    )


def _attribute_tokens_batch(
    vocabulary: Vocabulary, rule: str, texts: pa.Array, sections: pa.Array
) -> pa.Array:
    token_ids = encode_texts(vocabulary, texts)
    token_bytes = pc.binary_length(vocabulary.spellings).fill_null(0).to_numpy()
    chunks = split_by_size(pc.binary_length(texts).to_numpy(), _JOIN_BATCH_BYTES)
    return pa.concat_arrays(
        [
            _join_spans(
                rule, token_bytes, texts[chunk], token_ids[chunk], sections[chunk]
            )
            for chunk in chunks
        ]
    )


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    rule: str = "largest",
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Attribute the tokens of `text` to `sections` using `rule`, returning one row per section.

    Returns the keys, `section_no` (zero-based), `name`, `start`, `end`, `n_tokens`, `n_crossing`
    (tokens only partly inside the section), and the document-level totals `doc_tokens` and
    `unattributed_tokens` (tokens outside all sections). A document's `n_tokens` and unattributed
    tokens sum to its `doc_tokens`, even when sections overlap or leave gaps.

    Spans are measured in code points, are end-exclusive and are clipped to the text. Null spans,
    reversed spans, spans with a null endpoint and null texts are treated as empty. A document
    without sections yields one row with null section columns. Rows are processed independently, so
    duplicates and null keys get no special handling, and empty input gives empty output. Other
    columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    attribution_udf = make_arrow_udf(
        partial(_attribute_tokens_batch, vocabulary, rule),
        _ATTRIBUTION_TYPE,
        ENCODING_SLICE_BYTES,
    )
    attribution = attribution_udf(
        sanitize_text(), F.col("sections").cast(SECTIONS_TYPE)
    )
    total_cols = ["doc_tokens", "unattributed_tokens"]
    return (
        docs.select(*keys, F.inline(F.array(attribution)))
        .select(
            *keys,
            *total_cols,
            F.posexplode_outer("sections").alias("section_no", "section"),
        )
        .select(*keys, "section_no", "section.*", *total_cols)
    )
