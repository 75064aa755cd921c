"""Test byte-level BPE against tiktoken and a naive pairwise-merge reference implementation."""

import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costbook.llm import bpe, queries
from costbook.llm.rank_queue import RankQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_duplicates_and_conflicting_columns,
    make_document_table,
    documents,
    get_physical_plan,
    prose,
)


def test_rank_queue_pops_in_ascending_order():
    ranks = np.random.default_rng(0).integers(-1, 300_000, 2000)
    queue = RankQueue(300_000)
    queue.push_each(ranks, np.arange(len(ranks)))
    for expected in sorted(set(ranks[ranks >= 0])):
        rank, positions = queue.pop()
        assert (rank, list(positions)) == (
            expected,
            list(np.flatnonzero(ranks == expected)),
        )
    assert not queue


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("ab 'lst\n1.é"), min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(
    vocabulary, tiktoken_encoding, texts
):
    ids = bpe.encode_texts(vocabulary, pa.array(texts))
    assert ids.to_pylist() == [
        tiktoken_encoding.encode_ordinary(text) for text in texts
    ]
    assert bpe.decode_ids(vocabulary, ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_unicode_pre_tokenization_matches_tiktoken(vocabulary, tiktoken_encoding):
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in [*range(0xD800), *range(0x10000, 0x12000)]
    )
    (ids,) = bpe.encode_texts(vocabulary, pa.array([text])).to_pylist()
    assert ids == tiktoken_encoding.encode_ordinary(text)


@pytest.mark.parametrize(
    "unit", ["a", "abc", "漢", prose(1, 200).replace(" ", "")[1:60]]
)
def test_long_pre_token_matches_tiktoken(vocabulary, tiktoken_encoding, unit):
    text = unit * (300_001 // len(unit))
    (ids,) = bpe.encode_texts(vocabulary, pa.array([text])).to_pylist()
    assert ids == tiktoken_encoding.encode_ordinary(text)


def _reference_bpe_encode(ranks, pre_token):
    parts = [bytes([value]) for value in pre_token]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("seed", range(4))
def test_encoding_with_arbitrary_merge_ranks_matches_reference(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *multibyte_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)]
    encoded = bpe.encode_texts(
        bpe.Vocabulary.from_ranks(ranks), pa.array(texts)
    ).to_pylist()
    assert encoded == [_reference_bpe_encode(ranks, text.encode()) for text in texts]


def test_round_trip_query_matches_tiktoken(spark, data_dir, tiktoken_encoding):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", prose(1), prose(2, 60_000)]
    result_df = queries.bpe_round_trip(
        spark, data_dir(documents=make_document_table(texts))
    )
    assert get_physical_plan(result_df).count("_round_trip(") == 1
    actual = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        ids = tiktoken_encoding.encode_ordinary(text or "")
        packed_ids, text_bytes = (
            struct.pack(f"<{len(ids)}I", *ids),
            (text or "").encode(),
        )
        assert actual[doc_id] == (
            doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (packed_ids, text_bytes)),
        )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64], [64, None], [-1], [10**6]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()]
    assert decoded == [b"", b"", b"a", None, None, None]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, vocabulary):
    docs_df = add_duplicates_and_conflicting_columns(
        documents(spark, ["some text"])
    ).selectExpr("*", "1 token_ids", "2 decoded")
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert [(row.decoded, row.score) for row in rows] == [(b"some text", "theirs")] * 3
    assert bpe.encode_and_decode(docs_df, vocabulary).collect() == rows
    assert not bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).collect()
