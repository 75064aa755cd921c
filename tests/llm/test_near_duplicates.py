"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from costbook.llm import near_duplicates, queries, shingles, sql
from costbook.llm.components import connected_components
from costbook.llm.lsh_forest import LshForest
from costbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_conflicting_columns,
    make_document_table,
    documents,
    generate_words,
    prose,
)


def _generate_near_duplicates(seed, count, edit_counts, length=100):
    """Yield copies of one synthetic text, each with random word substitutions."""
    rng = random.Random(seed)
    base_tokens = generate_words(seed, length)
    for _ in range(count):
        tokens = list(base_tokens)
        for position in rng.sample(range(length), rng.choice(edit_counts)):
            tokens[position] = f"edit{rng.randrange(3)}"
        yield " ".join(tokens)


def _generate_overlapping_texts():
    tokens = generate_words(5, 400)
    sliding_windows = [
        " ".join(tokens[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *sliding_windows,
        *_generate_near_duplicates(1, 250, range(1, 9)),
        *_generate_near_duplicates(2, 60, [0, 1, 2], 25),
    ]
    texts += [
        *_generate_near_duplicates(3, 2, [50], 30_000),
        *map(prose, range(100, 140)),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark, data_dir):
    table = make_document_table(_generate_overlapping_texts())
    actual = queries.near_duplicates(spark, data_dir(documents=table)).collect()
    assert sorted(actual) == corpus.run_sql(sql.NEAR_DUPLICATES_SQL, documents=table)


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_recovers_edges_missed_by_lsh(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "_BLOCK_ROWS", block_rows)
    table = make_document_table(_generate_overlapping_texts())
    forest = LshForest(depths=(5, 6), region_size=2)
    groups_df = find_near_duplicate_groups(
        spark.createDataFrame(table), SimilarityConfig(2), forest, partners=1
    )
    assert sorted(groups_df.collect()) == corpus.run_sql(
        sql.NEAR_DUPLICATES_SQL, documents=table
    )


def test_shared_template_produces_no_candidate_pairs(spark, monkeypatch):
    original_in_blocks = near_duplicates._in_blocks
    join_counts = []

    def spy_in_blocks(*args):
        probe_df, index_df = original_in_blocks(*args)
        join_counts.append(
            (probe_df.count(), probe_df.join(index_df, ["shingle", "lane"]).count())
        )
        return probe_df, index_df

    monkeypatch.setattr(near_duplicates, "_in_blocks", spy_in_blocks)
    template = " ".join(f"w{n}" for n in range(87))
    pages = [
        template + "".join(f" p{page}w{n}" for n in range(14)) for page in range(500)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, pages), SimilarityConfig(2))
    assert all(row.kept for row in groups_df.collect())
    # Every page except one probes for candidates, using seven shingles each.
    assert join_counts == [(499 * 7, 0)]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i",
        "A b c d e f g h",
        "j k l m n o p q",
        "j k l m n o p",
        "x y",
        "X  y",
    ]
    actual = sorted(find_near_duplicate_groups(documents(spark, texts)).collect())
    assert [row[1:3] for row in actual] == [
        (5, 0),
        (4, 0),
        (4, 2),
        (3, 3),
        (1, 4),
        (1, 4),
    ]


def test_dense_regions_are_split_to_bound_their_size(spark):
    forest = LshForest(region_size=16)
    docs_df = documents(
        spark,
        [
            *_generate_near_duplicates(1, 600, [1, 2]),
            *_generate_near_duplicates(2, 3, [1]),
        ],
    )
    sketches_df = docs_df.select(
        "doc_id",
        shingles.minhash_sketch(F.col("text"), 2, forest.hashes).signature.alias(
            "signature"
        ),
    )
    with_roots_df = sketches_df.join(forest.shared_roots(sketches_df), "doc_id")
    regions_pdf = forest.with_regions(with_roots_df).drop("signature").toPandas()
    assert set(regions_pdf[regions_pdf.doc_id >= 600].depth) == {5}
    assert set(regions_pdf.depth) == set(forest.depths)
    assert regions_pdf.region.value_counts().max() < 4 * forest.region_size


def test_connected_components_of_large_path_and_star_graphs(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path_nodes = random.Random(0).sample(range(500), 500)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((3000, n) for n in range(1000, 3000)),
        (7, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(8)
    )
    assert sorted(components_df.collect()) == [(n, 0) for n in range(1, 500)] + [
        (n, 1000) for n in range(1001, 3001)
    ]


@pytest.mark.parametrize(
    "texts, kept", [([], []), ([prose(1), prose(1), None, None], [0, 2, 3])]
)
def test_handles_duplicates_conflicting_columns_and_empty_input(spark, texts, kept):
    docs_df = add_duplicates_and_conflicting_columns(documents(spark, texts))
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in result_df.collect()) == kept
