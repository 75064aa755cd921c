"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed by direction to one bucket per table, and a query probes its nearest buckets in
each table. Buckets store quantized codes, which losslessly prune the candidates to a shortlist (see
`shortlists`). The shortlist is reranked exactly on the original vectors in double precision. A query
only scans its buckets' original vectors when scores are too close for the codes to distinguish.

The probe count is calibrated on a bounded sample of queries, using brute-force results as ground
truth. Clustered data needs few probes, while unstructured data or data with very uneven norms needs
many, but recall is maintained in both cases.

Inputs have `vec_id` and `embedding` columns. Vectors that are null, zero, or have a null or
non-finite component are excluded. Vectors of different dimensions are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    make_arrow_udf,
    flat_map,
    positions_within_runs,
)
from costbook.llm.cross_polytope import CrossPolytopeTables
from costbook.llm.frames import top_n_per_key, hash_sample, materialize_bulk, measured
from costbook.llm.shortlists import SHORTLIST_SCHEMA, CandidateSelector, encode
from costbook.llm.vectors import IS_FINITE_NONZERO, as_matrix, deduplicate_by_vec_id
from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize

_TOP_K_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_QUERY_BATCH_SIZE = 128
_HASH_SLICE_BYTES = 2**18


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for finite, nonzero vectors, deduplicated by id."""
    return deduplicate_by_vec_id(df).filter(IS_FINITE_NONZERO)


def _build_top_k_lists(
    k: int, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> dict:
    """Group scored pairs into one row per query, with its top `k` distinct vectors."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate))
    queries, counts = np.unique(query_ids[order], return_counts=True)
    order = order[positions_within_runs(counts) < k]
    counts = np.minimum(counts, k)
    return {
        "query_id": queries,
        "vec_ids": to_list_array(vec_ids[order], counts),
        "scores": to_list_array(scores[order], counts),
    }


def _inner_products(
    left: np.ndarray, right: np.ndarray, pairs: tuple = (..., ...)
) -> np.ndarray:
    """Compute row inner products, summing in a fixed order so equal vectors get equal scores."""
    return sum(
        left_col[pairs[0]] * right_col[pairs[1]]
        for left_col, right_col in zip(left.T, right.T)
    )


def _rank_block(k: int, dimensions: int, queries: pa.Table, vectors: pa.Table) -> dict:
    """Return each query's top `k` vectors within a block.

    A matrix product selects the candidates. Its rounding depends on the shape of the block, so the
    candidates are rescored pair by pair to give equal vectors equal scores across blocks.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_matrix = as_matrix(dimensions, queries["embedding"])
    vec_matrix = as_matrix(dimensions, vectors["embedding"])
    results = [(query_ids[:0], vec_ids[:0], np.zeros(0))]
    for start in range(
        0, len(query_matrix) if len(vec_matrix) else 0, _QUERY_BATCH_SIZE
    ):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        batch_ids = query_ids[batch_slice]
        batch = query_matrix[batch_slice]
        not_self = batch_ids[:, None] != vec_ids
        approx_scores = np.where(not_self, batch @ vec_matrix.T, -np.inf)
        kth = max(len(vec_matrix) - k, 0)
        tolerance = 1e-12 * np.abs(batch).sum(axis=1) * np.abs(vec_matrix).max()
        cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, vec_idx = np.nonzero((approx_scores >= cutoffs[:, None]) & not_self)
        results.append(
            (
                batch_ids[query_idx],
                vec_ids[vec_idx],
                _inner_products(batch, vec_matrix, (query_idx, vec_idx)),
            )
        )
    return _build_top_k_lists(k, *map(np.concatenate, zip(*results)))


def _merge_top_k_lists(
    k: int, query_ids: pa.Array, vec_ids: pa.Array, scores: pa.Array
) -> dict:
    flat_query_ids = np.repeat(
        query_ids.to_numpy(), pc.list_value_length(vec_ids).to_numpy()
    )
    return _build_top_k_lists(
        k, flat_query_ids, vec_ids.flatten().to_numpy(), scores.flatten().to_numpy()
    )


def _rank_partial_results(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge partial lists, which may contain duplicate vectors, into the top `k` per query."""
    partitioned = partial_results.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    merged = flat_map(partitioned, partial(_merge_top_k_lists, k), _TOP_K_SCHEMA)
    pair = F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    return _select_top_k_pairs(merged.select("query_id", pair), k)


def _select_top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _dimensions(*dfs: DataFrame) -> int:
    max_dimensions = max(
        df.agg(F.max(F.size("embedding"))).first()[0] or 1 for df in dfs
    )
    return 2 ** (max_dimensions - 1).bit_length()


def _brute_force_search(
    vectors: DataFrame, sample: pa.Table, k: int, dimensions: int
) -> DataFrame:
    def rank_batch(vec_ids: pa.Array, embeddings: pa.Array) -> dict:
        block = pa.table({"vec_id": vec_ids, "embedding": embeddings})
        return _rank_block(k, dimensions, sample, block)

    return _rank_partial_results(flat_map(vectors, rank_batch, _TOP_K_SCHEMA), k)


def _hash_to_buckets(
    tables: CrossPolytopeTables, probes: int, embeddings: pa.Array
) -> pa.Array:
    buckets = tables.buckets(as_matrix(tables.dimensions, embeddings), probes)
    return to_list_array(buckets.ravel(), np.full(len(buckets), buckets[0].size))


def _with_buckets(
    vectors: DataFrame, tables: CrossPolytopeTables, probes: int
) -> DataFrame:
    hash_udf = make_arrow_udf(
        partial(_hash_to_buckets, tables, probes),
        "array<bigint>",
        1 + _HASH_SLICE_BYTES // probes,
    )
    return vectors.withColumn("buckets", hash_udf("embedding"))


def _build_index(vectors: DataFrame, tables: CrossPolytopeTables) -> DataFrame:
    """Compute each vector's quantized `code` and its `buckets`, one per table."""
    code = make_arrow_udf(partial(encode, tables.dimensions), "binary")("embedding")
    return materialize(
        _with_buckets(vectors.withColumn("code", code), tables, 1).drop("embedding")
    )


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.explode("buckets")).drop("buckets")


@dataclass(frozen=True)
class NeighbourSearch:
    """Configurable approximate nearest neighbour search.

    Attributes:
        sample_queries: Maximum number of queries sampled to calibrate the probe count.
        shortlist_factor: A query falls back to the original vectors if the codes cannot distinguish
            `shortlist_factor * k` of its candidates. Affects performance only, never the result.
    """

    k: int = 20
    target_recall: float = 0.97
    tables: int = 12
    bucket_rows: int = 512
    block_rows: int = 2048
    sample_queries: int = 256
    seed: int = 0
    shortlist_factor: int = 8

    def _probes_needed(
        self, vectors: DataFrame, queries: DataFrame, tables: CrossPolytopeTables
    ) -> int:
        """Return the probes per table needed to reach the target recall@k on a query sample."""
        sample = hash_sample(
            queries, self.sample_queries, "vec_id", F.lit(self.seed)
        ).toArrow()
        ground_truth = materialize(
            _brute_force_search(vectors, sample, self.k, tables.dimensions)
        )
        true_neighbours = vectors.join(F.broadcast(ground_truth), "vec_id").toArrow()
        if not len(true_neighbours):
            return 1
        true_buckets = tables.buckets(
            as_matrix(tables.dimensions, true_neighbours["embedding"])
        )[:, :, 0]
        query_idx = pc.index_in(
            true_neighbours["query_id"], sample["vec_id"]
        ).to_numpy()
        query_matrix, probes = as_matrix(tables.dimensions, sample["embedding"]), 1
        while probes < 2**tables.bits:
            batches = np.array_split(
                query_matrix, min(len(query_matrix), 1 + probes // 64)
            )
            probed = (
                buckets
                for batch in batches
                for buckets in tables.buckets(batch, probes)
            )
            hits = sum(
                np.isin(true_buckets[query_idx == i], buckets).any(axis=1).sum()
                for i, buckets in enumerate(probed)
            )
            if hits >= self.target_recall * len(true_neighbours):
                break
            probes = math.ceil(probes * 1.25)
        return probes

    def _blocks(
        self, entries: DataFrame, queries: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Salt both sides of oversized buckets, replicating rows to cover every pair of salts."""
        both_sides = entries.selectExpr("bucket", "true AS held").union(
            queries.selectExpr("bucket", "false")
        )
        salt_counts = both_sides.groupBy("bucket").agg(
            F.ceil(F.count_if(F.col("held")) / self.block_rows).alias("held_parts"),
            F.ceil(F.count_if(~F.col("held")) / self.block_rows).alias("asked_parts"),
        )
        salt_counts = measured(salt_counts.filter("held_parts > 0 AND asked_parts > 0"))

        def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return lookup_join(df, salt_counts, ["bucket"], "inner").selectExpr(
                *df.columns,
                f"pmod(xxhash64(vec_id), {side}_parts) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            )

        return salt_and_replicate(entries, "held", "asked"), salt_and_replicate(
            queries, "asked", "held"
        )

    def _per_block(
        self,
        entries: DataFrame,
        queries: DataFrame,
        compare: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Cogroup queries and vectors by block (see `_blocks`) and apply `compare` to each group."""

        def compare_block(query_block: pa.Table, vec_block: pa.Table) -> pa.Table:
            return pa.table(compare(query_block, vec_block))

        block_keys = ["bucket", "held_part", "asked_part"]
        sides = self._blocks(_explode_buckets(entries), _explode_buckets(queries))
        vec_groups, query_groups = (side.groupBy(*block_keys) for side in sides)
        return query_groups.cogroup(vec_groups).applyInArrow(compare_block, schema)

    def _shortlists(
        self, codes: DataFrame, queries: DataFrame, selector: CandidateSelector
    ) -> DataFrame:
        """Return one or more `vec_ids` shortlists per `query_id`, flagged `full` if at capacity."""
        per_block = self._per_block(codes, queries, selector.of_block, SHORTLIST_SCHEMA)
        per_task = flat_map(per_block, selector.merge, SHORTLIST_SCHEMA, BATCH_BYTES)
        partitioned = per_task.repartition("query_id").sortWithinPartitions("query_id")
        merged = flat_map(partitioned, selector.merge, SHORTLIST_SCHEMA, BATCH_BYTES)
        is_full = (F.size("vec_ids") == selector.length).alias("full")
        return materialize_bulk(merged.select("query_id", "vec_ids", is_full))

    def _reranked(
        self,
        shortlists: DataFrame,
        vectors: DataFrame,
        queries: DataFrame,
        dimensions: int,
    ) -> DataFrame:
        """Rerank the shortlists on the original vectors and return the top `k` per query."""

        def score_pairs(
            query_embeddings: pa.Array, vec_embeddings: pa.Array
        ) -> pa.Array:
            matrices = (
                as_matrix(dimensions, side)
                for side in (query_embeddings, vec_embeddings)
            )
            return pa.array(_inner_products(*matrices))

        with_queries = lookup_join(
            shortlists, queries.toDF("query_id", "asked"), ["query_id"], "inner"
        )
        candidates = with_queries.select(
            "query_id", "asked", F.explode("vec_ids").alias("vec_id")
        )
        scores = make_arrow_udf(score_pairs, "double")("asked", "embedding").alias(
            "score"
        )
        pairs = lookup_join(candidates, vectors, ["vec_id"], "inner").select(
            "query_id", "vec_id", scores
        )
        return _select_top_k_pairs(pairs, self.k)

    def _best_met(
        self, vectors: DataFrame, index: DataFrame, queries: DataFrame, dimensions: int
    ) -> DataFrame:
        """Return each query's top `k` among all the vectors in its probed `buckets`."""
        selector = CandidateSelector(self.k, self.shortlist_factor * self.k, dimensions)
        shortlists = self._shortlists(index, queries, selector)
        overflow_ids = shortlists.filter("full").select("query_id")
        complete_lists = shortlists.join(overflow_ids, "query_id", "left_anti")
        results = self._reranked(
            complete_lists, vectors, queries.drop("buckets"), dimensions
        )
        if not overflow_ids.isEmpty():
            fallback_queries = lookup_join(
                queries, overflow_ids, {"vec_id": "query_id"}, "left_semi"
            )
            originals = lookup_join(vectors, index.drop("code"), ["vec_id"], "inner")
            rank_exact = partial(_rank_block, self.k, dimensions)
            results = results.union(
                _rank_partial_results(
                    self._per_block(
                        originals, fallback_queries, rank_exact, _TOP_K_SCHEMA
                    ),
                    self.k,
                )
            )
        return materialize_bulk(results)

    def nearest(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Find each query's approximate `k` nearest neighbours.

        Returns `query_id`, `rank` (from 1), `vec_id` and `score`.

        A vector with the query's own id is excluded. Ties go to the smaller id, so only the first
        k + 1 of a set of identical vectors can be returned, and only those are indexed. A query
        with fewer than `k` candidates is retried with more probes until it has enough or has probed
        every bucket. Rows are deduplicated by id, and rows with a null id are dropped. The result
        is empty if either input is empty. Other columns are ignored.
        """
        embedding_keys = [F.xxhash64("embedding"), "embedding"]
        vectors = materialize(
            top_n_per_key(
                filter_valid_vectors(vectors), embedding_keys, ["vec_id"], self.k + 1
            )
        )
        queries = materialize(filter_valid_vectors(queries))
        dimensions = _dimensions(vectors, queries)
        num_vectors = vectors.count()
        polytope_bits = min(
            dimensions.bit_length(), (num_vectors // self.k).bit_length()
        )
        bits = max(polytope_bits, (num_vectors // self.bucket_rows).bit_length(), 1)
        tables = CrossPolytopeTables(dimensions, self.tables, bits, self.seed)
        index = _build_index(vectors, tables)

        def search(pending_queries: DataFrame, probes: int) -> DataFrame:
            hashed_queries = materialize(_with_buckets(pending_queries, tables, probes))
            results = self._best_met(vectors, index, hashed_queries, dimensions)
            completed_ids = results.filter(F.col("rank") == self.k).select("query_id")
            retry_queries = pending_queries.join(
                completed_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
            )
            if probes >= 2 ** bits or retry_queries.isEmpty():
                return results
            return results.join(completed_ids, "query_id", "left_semi").union(
                search(materialize(retry_queries), 8 * probes)
            )

        return search(queries, self._probes_needed(vectors, queries, tables))


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample_queries: int = 1000,
) -> float:
    """Return the recall@k of `results` on a query sample, or 1 if there are no true neighbours."""
    vectors = filter_valid_vectors(vectors)
    queries = filter_valid_vectors(queries)
    sample = hash_sample(queries, sample_queries, "vec_id").toArrow()
    ground_truth = _brute_force_search(
        vectors, sample, k, _dimensions(vectors, queries)
    )
    with_hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS met"),
        ["query_id", "vec_id"],
        "left",
    )
    return with_hits.agg(F.coalesce(F.avg(F.zeroifnull("met")), F.lit(1.0))).first()[0]
