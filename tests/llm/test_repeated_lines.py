"""Test repeated line removal against a reference with no hashing and unbounded match extension."""

import random

import pytest

from costbook.llm import queries, repeated_lines
from costbook.llm.repeated_lines import delete_repeated_runs, find_repeated_runs
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_duplicates_and_conflicting_columns,
    documents,
    prose,
    words,
)


def _reference_repeated_lines(texts, min_lines, min_words):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    line_numbers = [
        [n for n, line in enumerate(lines) if words(line)] for lines in lines_by_doc
    ]
    first_seen = {}
    for doc_id, lines in enumerate(lines_by_doc):
        doc_lines, deleted = [
            lines[n].strip(" \t\r\x0b\x0c") for n in line_numbers[doc_id]
        ], set()
        for start in range(len(doc_lines)):
            end = start + 1
            while (
                end - start < min_lines
                and len(words(" ".join(doc_lines[start:end]))) < min_words
            ):
                end += 1
            if end > len(doc_lines):
                continue
            origin_lines, origin_start = first_seen.setdefault(
                tuple(doc_lines[start:end]), (doc_lines, start)
            )
            if origin_lines is doc_lines and origin_start == start:
                continue
            offset = origin_start - start
            while (
                min(start, start + offset) > 0
                and doc_lines[start - 1] == origin_lines[start + offset - 1]
            ):
                start -= 1
            while (
                end < min(len(doc_lines), len(origin_lines) - offset)
                and doc_lines[end] == origin_lines[end + offset]
            ):
                end += 1
            deleted |= set(
                range(
                    line_numbers[doc_id][start],
                    [*line_numbers[doc_id], len(lines)][end],
                )
            )
        remaining = "\n".join(line for n, line in enumerate(lines) if n not in deleted)
        yield texts[doc_id] and remaining, len(lines), len(deleted)


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 8), (1, 50)])
def test_matches_reference_on_low_cardinality_lines(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "b c",
        "d e f",
        "g",
        prose(1, 30, 30),
        prose(2, 55, 55),
    ]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(80)
    ]
    rows_by_id = collect_by_id(
        delete_repeated_runs(documents(spark, texts), min_lines, min_words)
    )
    actual = [
        (rows_by_id[n].text, rows_by_id[n].n_lines, rows_by_id[n].n_deleted_lines)
        for n in sorted(rows_by_id)
    ]
    assert actual == list(_reference_repeated_lines(texts, min_lines, min_words))


def test_match_extends_in_both_directions(spark):
    passage = f"Heading\n{prose(1, 60, 60)}\n\nSigned"
    docs_df = documents(
        spark, [f"ours\n{passage}\nend", f"theirs\nmore\n{passage}\nfinish"]
    )
    assert set(find_repeated_runs(docs_df).drop("origin_line").collect()) == {
        (1, 2, 5, 0)
    }


def test_query_preserves_unique_text_and_short_repeats(spark, data_dir):
    long_text = prose(1, 90_000, 3)
    passage = prose(2, 62, 31)
    texts = [
        f"Menu\n{prose(3)}\n{passage}",
        f"Menu\n{prose(4)}",
        f"{passage}\nOwn",
        long_text,
        f"{long_text}\nMore",
    ]
    rows_by_id = collect_by_id(
        queries.deduplicated_lines(
            spark, data_dir(documents=corpus.make_document_table(texts))
        )
    )
    assert [rows_by_id[n].text for n in range(5)] == [
        texts[0],
        texts[1],
        "Own",
        long_text,
        "More",
    ]


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    rows_by_id = collect_by_id(
        delete_repeated_runs(
            add_duplicates_and_conflicting_columns(
                documents(spark, [prose(1), prose(1)])
            )
        )
    )
    assert {n: (row.text, row.deleted) for n, row in rows_by_id.items()} == {
        0: (prose(1), "theirs"),
        1: ("", "theirs"),
    }
    assert not delete_repeated_runs(documents(spark, [])).collect()


def test_plan_has_no_python_udfs_or_cross_joins(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "materialize", lambda df: df)
    monkeypatch.setattr(repeated_lines, "measured", lambda df: df)
    plan = corpus.get_physical_plan(delete_repeated_runs(documents(spark, ["a"])))
    assert not any(
        node in plan for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
