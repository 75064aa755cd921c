"""Find near-duplicate embeddings with an exact range join over pivot cells (see `pivots`).

A cosine similarity of at least c is equivalent to a distance of at most sqrt(2 - 2c) between the
normalized vectors. Identical vectors are deduplicated before the join and weighted by their count.
Each task holds one block in memory (the build side) and streams probe vectors (visitors) against
it. Instead of all matching pairs, it emits each vector's link count and one edge that keeps its
component connected, so the output is linear in the size of the component.

The pivots affect only the number of comparisons, never the result. Vectors with no cluster
structure lie near many cell boundaries. Adding pivots reduces the fraction of their pairs that is
compared, but the cost still grows superlinearly with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.batches import (
    to_list_array,
    to_struct_array,
    make_arrow_udf,
    flat_map,
    iter_sorted_groups,
)
from costbook.llm.components import connected_components, label_components
from costbook.llm.frames import hash_sample, measured
from costbook.llm.pivots import MINGLING, NUM_ROLES, VISITOR, Pivots, TaskLayout
from costbook.llm.vectors import (
    IS_FINITE_NONZERO,
    as_matrix,
    get_count_and_dimensions,
    normalize_rows,
    deduplicate_by_vec_id,
    rescale_rows,
)
from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize

_LINK_SCHEMA = "vec_id bigint, n_links bigint, partner bigint"
_CROWD_PROBES = 1024
_PAIR_BATCH_SIZE = 2**21
_ROUTED_BYTES = 2**18
_MAX_PARTITIONS = 2**16


class _Vectors:
    """Weighted vectors, stored both at full precision and as float32 unit vectors."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, dimensions: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.weights = rows["weight"].to_numpy()
        self.zones = rows["zone"].to_numpy()
        self.exact = rescale_rows(as_matrix(dimensions, rows["embedding"]))
        self.lengths = np.linalg.norm(self.exact, axis=1)
        self.rough = (self.exact / self.lengths[:, None]).astype(np.float32)

    def linked_to(self, other: _Vectors, min_cosine: float) -> np.ndarray:
        """Return a mask of the pairs that meet `min_cosine`, rechecking borderline ones in float64."""
        tolerance = (self.exact.shape[1] + 8) * np.finfo(np.float32).eps
        cosines = self.rough @ other.rough.T
        linked = cosines >= min_cosine - tolerance
        candidates = np.flatnonzero(linked.any(axis=1))
        row_idx, right_idx = np.nonzero(
            linked[candidates] & (cosines[candidates] < min_cosine + tolerance)
        )
        left_idx = candidates[row_idx]
        dot_products = np.zeros(len(row_idx))
        for left, right in zip(self.exact.T, other.exact.T):
            dot_products += left[left_idx] * right[right_idx]
        exact_cosines = dot_products / (
            self.lengths[left_idx] * other.lengths[right_idx]
        )
        linked[left_idx, right_idx] = exact_cosines >= min_cosine
        return linked


class _Block:
    """A task's build-side vectors, with their running link counts and connected components."""

    def __init__(self, rows: pa.Table, pivots: Pivots, min_cosine: float) -> None:
        self._pivots = pivots
        self._min_cosine = min_cosine
        self._dimensions = pivots.points.shape[1]
        self._held = _Vectors(rows, self._dimensions)
        self._links = np.zeros(len(rows), np.int64)
        self._root = np.arange(len(rows))

    def meet(self, rows: pa.RecordBatch, own: bool = False) -> Iterator[pa.RecordBatch]:
        """Probe the block with `rows` and yield those that match. Set `own` for a self-join."""
        build = self._held
        batch_size = max(_PAIR_BATCH_SIZE // len(self._root), 1)
        for start in range(0, len(rows), batch_size):
            probe = _Vectors(rows.slice(start, batch_size), self._dimensions)
            linked = probe.linked_to(build, self._min_cosine)
            if own:
                linked &= probe.ids[:, None] > build.ids
            elif linked.any():
                linked = self._pivots.counted(
                    linked, probe.exact, probe.zones, build.exact, build.zones[0]
                )
            matched = np.flatnonzero(linked.any(axis=1))
            if len(matched):
                linked = linked[matched]
                partners = linked.argmax(axis=1)
                self._links += probe.weights[matched] @ linked
                self._connect(linked, self._root[partners])
                yield _build_link_batch(
                    probe.ids[matched], linked @ build.weights, build.ids[partners]
                )

    def _connect(self, linked: np.ndarray, roots: np.ndarray) -> None:
        """Merge components linked by the same probe vector, given one of their roots per probe."""
        probe_idx, build_idx = np.nonzero(linked & (self._root != roots[:, None]))
        edges = np.array([roots[probe_idx], self._root[build_idx]])
        self._root = label_components(edges, len(self._root))[self._root]

    def result(self) -> pa.RecordBatch:
        """Return a link record for each build-side vector with at least one match."""
        matched = np.flatnonzero(self._links)
        ids = self._held.ids
        return _build_link_batch(
            ids[matched], self._links[matched], ids[self._root[matched]]
        )


def _build_link_batch(
    ids: np.ndarray, link_counts: np.ndarray, partners: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"vec_id": ids, "n_links": link_counts, "partner": partners})


def _find_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return exact duplicates with their group's smallest id (`original`) and size (`weight`)."""
    digests = vectors.select(
        "vec_id",
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    groups = digests.groupBy("low", "high").agg(
        F.min("vec_id").alias("original"), F.count("*").alias("weight")
    )
    return lookup_join(
        digests, groups.filter("weight > 1"), ["low", "high"], "inner"
    ).drop("low", "high")


def _values_by_zone(
    stats: pa.Table, column: str, num_zones: int, default: float = 0
) -> np.ndarray:
    values = np.full(num_zones, default)
    values[stats["zone"].to_numpy()] = stats[column].to_numpy()
    return values


@dataclass(frozen=True)
class RangeJoin:
    """Links vectors whose cosine similarity is at least `min_cosine`.

    The other fields affect only performance.

    Attributes:
        cell_rows: Number of distinct vectors per sampled pivot, up to `max_pivots` pivots.
        block_rows: Approximate maximum number of build-side vectors held by a task.
        visitors_per_task: Approximate maximum number of probe vectors streamed through a task.
    """

    min_cosine: float = 0.95
    cell_rows: int = 12_000
    max_pivots: int = 4096
    block_rows: int = 24_000
    visitors_per_task: int = 2**18

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return each vector's `vec_id`, `n_links`, `component_id` (smallest member id) and `kept`.

        A vector that is null, zero, or has a null or non-finite element matches nothing. Identical
        vectors always match, and `min_cosine` is inclusive. Vectors are never truncated; shorter
        ones are zero-padded. Rows with a null id are dropped, and the rest are deduplicated by id.
        Empty input produces empty output, and other columns are ignored.
        """
        deduplicated = deduplicate_by_vec_id(embeddings)
        valid_vectors = deduplicated.filter(IS_FINITE_NONZERO)
        duplicates = measured(_find_duplicate_vectors(valid_vectors))

        def with_original(df: DataFrame) -> DataFrame:
            joined = lookup_join(df, duplicates, ["vec_id"]).fillna(1, ["weight"])
            return joined.withColumn("original", F.coalesce("original", "vec_id"))

        originals = (
            with_original(valid_vectors).filter("original = vec_id").drop("original")
        )
        links = materialize(self._links(originals))
        counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        components = connected_components(links.select("vec_id", "partner"))
        with_counts = lookup_join(
            with_original(deduplicated.select("vec_id")), counts, {"original": "vec_id"}
        )
        return lookup_join(with_counts, components, {"original": "doc_id"}).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + weight - 1 AS n_links",
            "coalesce(component_id, original) AS component_id",
            "vec_id = coalesce(component_id, original) AS kept",
        )

    def _links(self, vectors: DataFrame) -> DataFrame:
        """Return partial `n_links` counts per vector and `partner` edges spanning each component."""
        spark = vectors.sparkSession
        count, dimensions = get_count_and_dimensions(vectors)
        if not count:
            return spark.createDataFrame([], _LINK_SCHEMA)
        pivots = spark.sparkContext.broadcast(self._pivots(vectors, count, dimensions))

        def assign_zones(embeddings: pa.Array) -> pa.Array:
            zone, distance = pivots.value.homes(
                normalize_rows(as_matrix(dimensions, embeddings))
            )
            return to_struct_array(zone=zone, distance=distance)

        zone_udf = make_arrow_udf(
            assign_zones, "struct<zone: bigint, distance: double>", _ROUTED_BYTES
        )
        assigned = materialize(
            vectors.select("*", F.inline(F.array(zone_udf("embedding"))))
        )
        agg_exprs = (
            "count(*) AS members",
            "max(distance) AS extent",
            "sum(weight) AS total",
        )
        zones = materialize(
            assigned.groupBy("zone").agg(
                *map(F.expr, agg_exprs), F.min("vec_id").alias("partner")
            )
        )
        core_vectors = lookup_join(
            assigned, zones.filter("zone % 2 = 0 AND members > 1"), ["zone"], "inner"
        )
        links = self._compare(self._seated(assigned, pivots, zones.toArrow()), pivots)
        return links.union(
            core_vectors.selectExpr("vec_id", "total - weight", "partner")
        )

    def _pivots(self, vectors: DataFrame, count: int, dimensions: int) -> Pivots:
        num_pivots = min(math.ceil(count / self.cell_rows), self.max_pivots)
        sample = hash_sample(vectors, num_pivots + _CROWD_PROBES, "vec_id").toArrow()[
            "embedding"
        ]
        radius = math.sqrt(2 - 2 * self.min_cosine)
        points = normalize_rows(as_matrix(dimensions, sample))
        return Pivots.choose(points, _CROWD_PROBES, num_pivots, radius)

    def _seated(
        self, assigned: DataFrame, pivots: Broadcast[Pivots], zones: pa.Table
    ) -> DataFrame:
        """Replicate each vector once per `seat` (a task and role key) and partition by task.

        Partitions are sorted so that each block's rows precede its probe rows.
        """
        num_cells, dimensions = pivots.value.points.shape
        extents = _values_by_zone(zones, "extent", 2 * num_cells, -np.inf)

        def get_probe_mask(home_zones: pa.Array, embeddings: pa.Array) -> np.ndarray:
            vectors = normalize_rows(as_matrix(dimensions, embeddings))
            return pivots.value.visits(vectors, home_zones.to_numpy(), extents)

        def count_probes(home_zones: pa.Array, embeddings: pa.Array) -> dict:
            counts = get_probe_mask(home_zones, embeddings).sum(axis=0)
            return {"zone": np.flatnonzero(counts), "visitors": counts[counts > 0]}

        schema = "zone bigint, visitors bigint"
        partial_counts = flat_map(
            assigned.select("zone", "embedding"), count_probes, schema, _ROUTED_BYTES
        )
        probe_counts = (
            partial_counts.groupBy("zone")
            .agg(F.sum("visitors").alias("visitors"))
            .toArrow()
        )
        tasks = TaskLayout(
            blocks=-(
                -_values_by_zone(zones, "members", 2 * num_cells) // self.block_rows
            ),
            copies=1
            + _values_by_zone(probe_counts, "visitors", 2 * num_cells)
            // self.visitors_per_task,
        )

        def get_routing_keys(
            ids: pa.Array, home_zones: pa.Array, embeddings: pa.Array
        ) -> pa.Array:
            probe_mask = get_probe_mask(home_zones, embeddings)
            return to_list_array(
                *tasks.seats(ids.to_numpy(), home_zones.to_numpy(), probe_mask)
            )

        routing_udf = make_arrow_udf(get_routing_keys, "array<bigint>", _ROUTED_BYTES)
        routing_key = F.explode(routing_udf("vec_id", "zone", "embedding")).alias(
            "seat"
        )
        num_partitions = min(len(tasks), _MAX_PARTITIONS)
        return (
            assigned.select(routing_key, "vec_id", "weight", "zone", "embedding")
            .repartitionById(
                num_partitions, F.expr(f"int(seat div {NUM_ROLES} % {num_partitions})")
            )
            .sortWithinPartitions("seat")
        )

    def _compare(self, partitioned: DataFrame, pivots: Broadcast[Pivots]) -> DataFrame:
        def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, task in groupby(
                iter_sorted_groups(batches, "seat"), lambda group: group[0] // NUM_ROLES
            ):
                for routing_key, role_batches in task:
                    role = routing_key % NUM_ROLES
                    if role != VISITOR:
                        role_batches = list(role_batches)
                        block = _Block(
                            pa.Table.from_batches(role_batches),
                            pivots.value,
                            self.min_cosine,
                        )
                    if role in (MINGLING, VISITOR):
                        for batch in role_batches:
                            yield from block.meet(batch, own=role == MINGLING)
                yield block.result()

        return partitioned.mapInArrow(join_blocks, _LINK_SCHEMA)
