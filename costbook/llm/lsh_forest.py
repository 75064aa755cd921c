"""Generate candidate pairs with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree reads the signature from a different offset, which gives a document one label per tree.
A node is a label prefix. Sorting by label places a document next to those sharing its longest
common prefix, and these neighbours become its candidates.

Documents are only paired within the same *root*, a node at the minimum depth. Oversized nodes are
split at greater depths until every sort partition (region) is small. Pairs within a region are never
fully enumerated, so a group of any size yields one candidate per member and tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbook.llm import shingles
from costbook.llm.frames import measured
from costbook.operators.keyed import lookup_join

_VALUE_BYTES = shingles.SIGNATURE_TYPE.itemsize


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate generation.

    Two sets of similarity s share no root with probability (1 - s ** depths[0]) ** trees. With the
    defaults that is 3e-6 at 0.8 and 4e-13 at 0.9. Lower thresholds need shallower roots.
    """

    trees: int = 32
    depths: tuple[int, ...] = (5, 10, 20, 40)
    region_size: int = 64

    @property
    def hashes(self) -> int:
        """Signature length. Roots use disjoint hashes; deeper nodes reuse those of later trees."""
        return self.trees * self.depths[0]

    def _label(self, depth: int) -> Column:
        start = F.col("tree") * self.depths[0] * _VALUE_BYTES + 1
        return F.substring(
            F.concat("signature", "signature"), start, depth * _VALUE_BYTES
        )

    def _node(self, depth: int) -> Column:
        return F.xxhash64("tree", self._label(depth))

    def shared_roots(self, sketches: DataFrame) -> DataFrame:
        """Collect each document's shared roots into `roots`, an array of (`tree`, `root`, `members`).

        Documents that share no root are omitted.
        """
        trees = sketches.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        )
        entries = trees.select(
            "doc_id", "tree", self._node(self.depths[0]).alias("root")
        )
        shared = (
            entries.groupBy("root")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        roots_col = F.collect_list(F.struct("tree", "root", "members")).alias("roots")
        return (
            lookup_join(entries, measured(shared), ["root"], "inner")
            .groupBy("doc_id")
            .agg(roots_col)
        )

    def with_regions(self, docs_with_roots: DataFrame) -> DataFrame:
        """Return one row per document and shared root, with its sort partition key `region`.

        Each document is assigned to its deepest oversized node, whose `depth` is also returned.
        That node is hash-partitioned into regions by branch, keeping small branches intact. At the
        maximum depth, documents are partitioned individually, with a different hash in each tree.
        """
        entries = docs_with_roots.select("doc_id", "signature", F.inline("roots"))
        descendant_nodes = [self._node(depth) for depth in self.depths[1:]]
        branches = [*descendant_nodes, F.xxhash64("tree", "doc_id")]
        is_oversized = F.col("members") > self.region_size
        branch_entries = entries.filter(is_oversized).select(
            F.explode(F.array(*descendant_nodes).cast("array<bigint>")).alias("branch")
        )
        branch_counts = branch_entries.groupBy("branch").agg(
            F.count("*").alias("members")
        )
        oversized = measured(
            branch_counts.filter(is_oversized).withColumnRenamed("members", "below")
        )

        assigned = entries.withColumns(
            {
                "node": F.col("root"),
                "held": F.col("members"),
                "depth": F.lit(self.depths[0]),
                "branch": branches[0],
            }
        )
        for depth, next_branch in zip(self.depths[1:], branches[1:]):
            child_values = {
                "node": F.col("branch"),
                "held": F.col("below"),
                "depth": depth,
                "branch": next_branch,
            }
            should_descend = F.col("below").isNotNull()
            updates = {
                name: F.when(should_descend, value).otherwise(F.col(name))
                for name, value in child_values.items()
            }
            assigned = (
                lookup_join(assigned, oversized, ["branch"])
                .withColumns(updates)
                .drop("below")
            )
        salt = F.pmod("branch", F.ceil(F.col("held") / self.region_size))
        return assigned.select(
            "doc_id",
            "signature",
            "tree",
            "members",
            "depth",
            F.xxhash64("node", salt).alias("region"),
        )

    def neighbours(self, docs_with_roots: DataFrame) -> DataFrame:
        """Return distinct pairs of `doc_id` and a smaller `other_id` that are adjacent in any tree.

        `agreement` is their estimated Jaccard similarity. `alone` is true if they are the only two
        members of a root.
        """
        label_window = Window.partitionBy("region").orderBy(
            self._label(self.depths[-1]), "doc_id"
        )
        lag_cols = {"other_id": F.lag("doc_id"), "other_signature": F.lag("signature")}
        pairs = self.with_regions(docs_with_roots).withColumns(
            {name: lag.over(label_window) for name, lag in lag_cols.items()}
        )
        scored_pairs = pairs.filter("other_id IS NOT NULL").select(
            F.greatest("doc_id", "other_id").alias("doc_id"),
            F.least("doc_id", "other_id").alias("other_id"),
            shingles.estimate_jaccard(
                F.col("signature"), F.col("other_signature")
            ).alias("agreement"),
            "members",
        )
        return scored_pairs.groupBy("doc_id", "other_id").agg(
            F.max("agreement").alias("agreement"),
            (F.min("members") == 2).alias("alone"),
        )
