"""Test token attribution against a token-by-token reference count using tiktoken."""

import random

import pytest

from costbook.llm import queries, token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    make_document_table,
    prose,
)


def _iter_token_char_indices(encoding, text):
    byte_to_char_index = [
        n for n, character in enumerate(text) for _ in character.encode()
    ]
    offset = 0
    for token_bytes in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        yield set(byte_to_char_index[offset : offset + len(token_bytes)])
        offset += len(token_bytes)


def _reference_token_counts(encoding, text, spans, rule):
    counts = [0.0] * len(spans)
    crossing = [0] * len(spans)
    unattributed = 0
    for char_indices in _iter_token_char_indices(encoding, text):
        overlaps = {
            n: len(char_indices & set(range(*span))) for n, span in enumerate(spans)
        }
        overlapping_spans = sorted(
            (n for n in overlaps if overlaps[n]), key=lambda n: max(spans[n][0], 0)
        )
        unattributed += not overlapping_spans
        for n in overlapping_spans:
            crossing[n] += overlaps[n] < len(char_indices)
            counts[n] += {
                "first": n == overlapping_spans[0],
                "largest": n == max(overlapping_spans, key=overlaps.get),
                "proportional": overlaps[n] / sum(overlaps.values()),
            }[rule]
    return counts, crossing, unattributed


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_matches_reference_on_arbitrary_spans(
    spark, vocabulary, tiktoken_encoding, rule
):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 15) + " 漢字🙂é" for seed in range(20))]
    offset_ranges = [range(-3, len(text or "") + 5) for text in texts]
    spans = [
        [tuple(rng.choices(offsets, k=2)) for _ in range(6)]
        for offsets in offset_ranges
    ]
    rows = [
        (n, text, [("part", *span) for span in spans[n]])
        for n, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, sections {token_counts.SECTIONS_TYPE}"
    )
    result = token_counts.attribute_tokens(docs_df, vocabulary, rule).collect()
    for n, text in enumerate(texts):
        counts, crossing, unattributed = _reference_token_counts(
            tiktoken_encoding, text or "", spans[n], rule
        )
        doc_rows = [row for row in result if row.doc_id == n]
        assert [row.n_tokens for row in doc_rows] == pytest.approx(counts)
        assert [row.n_crossing for row in doc_rows] == crossing
        assert doc_rows[0].unattributed_tokens == unattributed
        assert doc_rows[0].doc_tokens == pytest.approx(sum(counts) + unattributed)


def test_paragraphs_cover_all_text_and_tokens(spark, data_dir, tiktoken_encoding):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(2, 60_000), prose(3)]
    input_dir = data_dir(documents=make_document_table(texts))
    result = sorted(queries.paragraph_token_counts(spark, input_dir).collect())
    for n, text in enumerate(text or "" for text in texts):
        doc_rows = [row for row in result if row.doc_id == n]
        assert [
            text[row.start : row.end].removesuffix("\n") for row in doc_rows
        ] == text.split("\n")
        assert sum(row.n_tokens for row in doc_rows) == len(
            tiktoken_encoding.encode_ordinary(text)
        )


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    df = spark.createDataFrame(
        [(1, "in", None, "ter")], "doc_id long, a string, b string, c string"
    )
    sections_df = token_counts.with_field_sections(df, ["a", "b", "c"], separator="")
    counts_df = token_counts.attribute_tokens(sections_df, vocabulary).select(
        "name", "n_tokens", "n_crossing"
    )
    assert counts_df.collect() == [("a", 0, 1), ("b", 0, 0), ("c", 1, 1)]


def test_handles_missing_sections_duplicates_conflicting_columns_and_empty_input(
    spark, vocabulary
):
    rows = [
        (0, "a b", None),
        (1, "a b", []),
        (2, "a b", [None]),
        (3, "a b", [("x", None, 3)]),
    ]
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, sections {token_counts.SECTIONS_TYPE}"
    )
    result = token_counts.attribute_tokens(
        add_duplicates_and_conflicting_columns(docs_df), vocabulary
    ).collect()
    assert [(row.n_tokens or 0, row.unattributed_tokens) for row in result] == [
        (0, 2)
    ] * 12
    assert not token_counts.attribute_tokens(docs_df.limit(0), vocabulary).collect()
