"""Group near-duplicate documents using a MinHash LSH forest, verified on full shingle sets.

1. Group documents with identical shingle sets and index one representative of each in the forest.
2. Verify each document's top forest neighbours and compute connected components of the matches.
3. A root that still spans several components may contain a similar pair that was not adjacent.
   Resolve its members exactly with prefix filtering (Xiao et al., 2008).

The result is the connected components of all similar pairs that share a root, without expanding any
group into all its pairs. Templated pages that fall just below the threshold are not paired in
step 3 either. Skewed shingles, on which many documents must be joined, are salted into blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm import shingles
from costbook.llm.components import connected_components
from costbook.llm.frames import (
    top_n_per_key,
    semi_join_ids,
    anti_join_ids,
    measured,
    deduplicate_by_id,
)
from costbook.llm.lsh_forest import LshForest
from costbook.llm.words import sanitize_text
from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize

_BLOCK_ROWS = 1024
_SALTED_SHINGLE_KEY = ("shingle", "lane")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingles is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's `doc_id` to `original`, the smallest id with the same shingle set."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    grouped = lookup_join(sketches, digest_groups.filter("n > 1"), ["digest"], "inner")
    return grouped.filter("doc_id != original").select("doc_id", "original")


def _select_candidate_pairs(
    neighbours: DataFrame, similarity: SimilarityConfig, num_hashes: int, partners: int
) -> DataFrame:
    """Select pairs from two-member roots, plus each document's top `partners` other pairs.

    Pairs whose estimated similarity is more than six sigma below the threshold are dropped.
    """
    threshold = similarity.percent / 100
    min_estimate = threshold - 6 * math.sqrt(threshold * (1 - threshold) / num_hashes)
    endpoints = neighbours.filter(F.col("agreement") >= min_estimate).withColumn(
        "end", F.explode(F.array("doc_id", "other_id"))
    )
    pair_hash = F.xxhash64("doc_id", "other_id")
    top_pairs = top_n_per_key(
        endpoints,
        ["end", F.when(F.col("alone"), pair_hash)],
        [F.desc("agreement"), pair_hash],
        partners,
    )
    return top_pairs.select("doc_id", "other_id").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = texts.select("doc_id", "text")
    with_text = lookup_join(pairs, texts, ["doc_id"], "inner")
    text_pairs = lookup_join(
        with_text,
        texts.withColumnRenamed("text", "other_text"),
        {"other_id": "doc_id"},
        "inner",
    )
    is_match = shingles.is_similar(
        F.col("text"), F.col("other_text"), similarity.shingle_words, similarity.percent
    )
    return materialize(text_pairs.filter(is_match).select(*pairs.columns))


def _with_component(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Set `component_id` to the component of `key`, defaulting to the key itself."""
    joined = lookup_join(
        df, components.withColumnRenamed("component_id", "found"), {key: "doc_id"}
    )
    return joined.withColumn("component_id", F.coalesce("found", key)).drop("found")


def _find_unresolved_docs(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` for roots with over two members and multiple components."""
    entries = docs.select("doc_id", "component_id", F.inline("roots")).filter(
        "members > 2"
    )
    root_flags = entries.groupBy("root").agg(
        F.expr("min(component_id) != max(component_id) AS mixed")
    )
    unresolved = lookup_join(entries, root_flags.filter("mixed"), ["root"], "left_semi")
    return unresolved.select("doc_id", "component_id").distinct()


def _build_prefix_index(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the rarest one a document shares with a similar document.

    If that shingle is the document's nth most frequent, the overlap is at most n. So n must be at
    least the minimum overlap `needed`, and the other set can have at most `reach` shingles.
    """
    shingles_col = shingles.shingle_set(F.col("text"), similarity.shingle_words)
    shingle_sets = materialize(docs.select("doc_id", shingles_col.alias("all")))
    postings = shingle_sets.select(
        "doc_id", F.size("all").alias("size"), F.explode("all").alias("shingle")
    )
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    by_frequency_desc = F.expr(
        "sort_array(collect_list(struct(holders, shingle)), false).shingle"
    )
    ordered = (
        lookup_join(postings, shared, ["shingle"], "inner")
        .groupBy("doc_id", "size")
        .agg(by_frequency_desc.alias("shared"))
    )
    percent = similarity.percent
    return (
        ordered.selectExpr("*", f"int((size * {percent}L + 99) div 100) AS needed")
        .selectExpr(
            "doc_id",
            "size",
            "needed",
            "posexplode(slice(shared, needed, size)) AS (spare, shingle)",
        )
        .selectExpr(
            "doc_id",
            "shingle",
            "size",
            f"(needed + spare) * {100 + percent}L div {percent} - size AS reach",
        )
    )


def _in_blocks(seekers: DataFrame, offered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of each skewed join key and assign a `block` id to every pair of salts."""
    both_sides = seekers.selectExpr(*_SALTED_SHINGLE_KEY, "true AS seeks").union(
        offered.selectExpr(*_SALTED_SHINGLE_KEY, "false")
    )
    salt_counts = both_sides.groupBy(*_SALTED_SHINGLE_KEY).agg(
        F.expr(f"int(ceil(count_if(seeks) / {_BLOCK_ROWS})) AS seeking"),
        F.expr(f"int(ceil(count_if(NOT seeks) / {_BLOCK_ROWS})) AS offering"),
    )
    skewed_keys = measured(salt_counts.filter("seeking > 1 OR offering > 1"))

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = lookup_join(df, skewed_keys, _SALTED_SHINGLE_KEY).fillna(
            1, [side, other_side]
        )
        replicated = with_counts.selectExpr(
            *df.columns,
            f"int(pmod(xxhash64(doc_id), {side})) AS {side}",
            f"posexplode(array_repeat(0, {other_side})) AS ({other_side}, unused)",
        )
        return replicated.selectExpr(
            *df.columns, "(bigint(seeking) << 32) + offering AS block"
        )

    return salt_and_replicate(seekers, "seeking", "offering"), salt_and_replicate(
        offered, "offering", "seeking"
    )


def _find_cross_component_pairs(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs from different components that the exact bounds cannot prune.

    For each shingle, only documents outside its largest component probe for matches. The smaller
    document of a match has `size <= reach`, so two documents that both fail this are never joined.
    """
    doc_metadata = docs.select("doc_id", "component_id", "parity")
    prefixes = materialize(
        _build_prefix_index(docs, similarity).join(doc_metadata, "doc_id")
    )
    component_counts = prefixes.groupBy("shingle", "component_id").count()
    largest_id = F.expr("max(struct(count, component_id)).component_id AS component_id")
    largest_components = component_counts.groupBy("shingle").agg(largest_id)
    probe_prefixes = lookup_join(
        prefixes, largest_components, ["shingle", "component_id"], "left_anti"
    )
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{n}] ^ b.parity[{n}])"
        for n in range(shingles.PARITY_WORDS)
    )
    probe_side, index_side = _in_blocks(
        materialize(probe_prefixes).withColumn("lane", F.expr("size <= reach")),
        prefixes.withColumn(
            "lane", F.expr("explode(array_distinct(array(true, size > reach)))")
        ),
    )
    join_condition = f"""a.shingle = b.shingle AND a.lane = b.lane AND a.block = b.block
        AND a.component_id != b.component_id
        AND b.size <= a.reach AND a.size <= b.reach
        AND ({hamming_distance}) * {100 + similarity.percent}L
            <= (a.size + b.size) * {100 - similarity.percent}L"""
    pairs = probe_side.alias("a").join(index_side.alias("b"), F.expr(join_condition))
    return pairs.selectExpr(
        "a.doc_id",
        "b.doc_id AS other_id",
        "a.component_id",
        "b.component_id AS other_component",
    ).distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
    partners: int = 3,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept`.

    `partners` is the number of neighbours verified per document in step 2. It shifts work between
    steps 2 and 3 and has no effect on the result.

    Null or blank texts have no shingles and match nothing. The similarity threshold is inclusive.
    Texts are compared in full, regardless of length. Rows are deduplicated by id, and rows with a
    null id are dropped. Empty input gives an empty result, and other columns are ignored.
    """
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    sketch_col = shingles.minhash_sketch(
        F.col("text"), similarity.shingle_words, forest.hashes
    )
    sketches = materialize(texts.select("doc_id", F.inline(F.array(sketch_col))))
    non_empty = sketches.filter("n_shingles > 0")
    duplicates = measured(_find_identical_shingle_sets(non_empty))
    representatives = lookup_join(non_empty, duplicates, ["doc_id"], "left_anti")

    docs_with_roots = materialize(
        representatives.drop("digest").join(
            forest.shared_roots(representatives), "doc_id"
        )
    )
    candidate_texts = materialize(semi_join_ids(texts, docs_with_roots))
    pairs = _select_candidate_pairs(
        forest.neighbours(docs_with_roots), similarity, forest.hashes, partners
    )
    components = connected_components(_verify_pairs(pairs, candidate_texts, similarity))

    unresolved_ids = measured(
        _find_unresolved_docs(_with_component(docs_with_roots, components, "doc_id"))
    )
    unresolved_docs = materialize(
        candidate_texts.join(unresolved_ids, "doc_id").join(
            docs_with_roots.select("doc_id", "parity"), "doc_id"
        )
    )
    cross_edges = _verify_pairs(
        _find_cross_component_pairs(unresolved_docs, similarity),
        unresolved_docs,
        similarity,
    )
    merged_components = connected_components(
        cross_edges.select("component_id", "other_component")
    )

    grouped = lookup_join(sketches, duplicates, ["doc_id"]).withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    grouped = _with_component(
        _with_component(grouped, components, "original"),
        merged_components,
        "component_id",
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return anti_join_ids(
        docs, find_near_duplicate_groups(docs, similarity).filter("NOT kept")
    )
