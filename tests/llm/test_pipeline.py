"""Test the pipeline stages on a corpus with injected data quality issues."""

import pyarrow as pa
import pytest

import corpus_pipeline
from costbook.llm.frames import hash_sample, measured
from costbook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    make_document_table,
    documents,
    get_physical_plan,
    prose,
    words,
)


def test_each_stage_produces_expected_output(spark, data_dir, tiktoken_encoding):
    clean_texts = [prose(n, 200, 200) for n in range(150)]
    # Inject low-quality texts, an exact duplicate, a duplicated passage and a near-duplicate.
    low_quality_texts = [prose(n).upper().replace(" ", "## ") for n in range(5)]
    duplicate_texts = [
        clean_texts[0],
        f"{prose(900)}\n{clean_texts[1]}",
        f"{clean_texts[2]} More.",
    ]
    table = make_document_table(
        [*clean_texts, *low_quality_texts, *duplicate_texts, *EDGE_CASE_TEXTS],
        ["a", "b", None],
    )
    labels = pa.table({"doc_id": range(158), "quality": [1] * 150 + [0] * 5 + [1] * 3})
    input_dir = data_dir(documents=table, labels=labels)

    input_df = spark.createDataFrame(table)
    docs_df = add_duplicates_and_conflicting_columns(input_df)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        stage_outputs.append(sorted(docs_df.collect(), key=lambda row: row.doc_id))
        assert docs_df.dtypes == input_df.dtypes or stage is corpus_pipeline.tokenize
    filtered, line_deduped, doc_deduped, mixed, encoded = stage_outputs
    assert [row.doc_id for row in filtered] == [*range(150), 155, 156, 157]
    assert [row.text for row in line_deduped] == [
        *clean_texts,
        prose(900),
        duplicate_texts[2],
    ]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert doc_deduped == line_deduped[:-1]
    word_counts = [
        sum(len(words(row.text)) for row in rows) for rows in (doc_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=300)
    assert [row.token_ids for row in encoded] == [
        tiktoken_encoding.encode_ordinary(row.text) for row in mixed
    ]
    assert all(row.round_trips for row in encoded)


@pytest.mark.parametrize("number, kept", [*enumerate([0, 4, 4, 3, 12])])
def test_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, data_dir, number, kept
):
    input_dir = data_dir(labels=pa.table({"doc_id": [0], "quality": [1]}))
    docs_df = add_duplicates_and_conflicting_columns(
        documents(spark, [None, "", "one", "two"], [None])
    )
    assert corpus_pipeline.STAGES[number][1](spark, docs_df, input_dir).count() == kept


def test_stages_do_not_truncate_long_texts(spark, data_dir, tiktoken_encoding):
    input_dir = data_dir(labels=pa.table({"doc_id": [0], "quality": [1]}))
    long_text, suffix = prose(1, 60_000), prose(2)

    def run_stage(stage, *texts):
        return sorted(stage(spark, documents(spark, texts), input_dir).collect())

    def get_output_texts(stage, *texts):
        return [row.text for row in run_stage(stage, *texts)]

    assert get_output_texts(
        corpus_pipeline.filter_quality, long_text, long_text + " spam" * 70_000
    ) == [long_text]
    suffixed_text = f"{long_text}\n{suffix}"
    assert get_output_texts(
        corpus_pipeline.deduplicate_lines, suffix, suffixed_text
    ) == [suffix, long_text]
    longer_text = f"{long_text} {prose(3, 20_000)}"
    unique_texts = get_output_texts(
        corpus_pipeline.deduplicate_documents, long_text, suffixed_text, longer_text
    )
    assert unique_texts == [long_text, longer_text]
    assert get_output_texts(corpus_pipeline.mix_sources, long_text) == [
        long_text,
        long_text,
    ]
    assert run_stage(corpus_pipeline.tokenize, long_text)[
        0
    ].token_ids == tiktoken_encoding.encode(long_text)


def test_empty_corpus_produces_no_rows(spark, data_dir):
    input_dir = data_dir(
        documents=make_document_table([]),
        labels=pa.table({"doc_id": [0], "quality": [1]}),
    )
    assert not corpus_pipeline.run(spark, input_dir).collect()


def test_broadcasts_only_tables_within_size_limit(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = documents(spark, ["x" * 1000])
    plans = [
        get_physical_plan(docs_df.join(measured(docs_df, limit), "doc_id"))
        for limit in (1000, 2000)
    ]
    assert ["Broadcast" in plan for plan in plans] == [False, True]


@pytest.mark.parametrize("rows", [0, 7, 50_000])
def test_hash_sample_returns_rows_with_smallest_hashes(spark, rows):
    hashed_df = spark.range(rows).selectExpr("xxhash64(id) AS draw", "id")
    assert (
        hash_sample(hashed_df, 20, "id").collect() == sorted(hashed_df.collect())[:20]
    )
