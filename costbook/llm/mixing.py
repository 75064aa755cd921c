"""Mix sources to target weights with Efraimidis-Spirakis sampling. No Python runs in tasks.

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each
document gets a sort key: an exponential variate divided by its quality weight. Selecting documents
in key order is weighted sampling without replacement, and a prefix sum of sizes gives the cutoff.

All prefix sums are computed in blocks, so a single task never has to sort one huge source or
millions of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.llm.frames import measured, deduplicate_by_id, make_unique_column_name
from costbook.llm.words import sanitize_text, split_words
from costbook.operators.keyed import lookup_join
from costbook.operators.running import with_running_totals
from costbook.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def lexical_diversity(words: Column) -> Column:
    """Compute Herdan's C: near 1 for prose of any length, near 0 for highly repetitive text."""
    return F.try_divide(
        F.log1p(F.size(F.array_distinct(words))), F.log1p(F.size(words))
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    order = [F.col("source").asc_nulls_last()]
    numbered = with_running_totals(
        sources.withColumn("place", F.lit(1)), [], order, ["place"]
    )
    weight_array = F.lit([float(weight) for weight in weights])
    weight = F.get(
        weight_array, ((F.col("running_place") - 1) % len(weights)).cast("int")
    )
    return numbered.select("source", "source_size", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add a `target` word count to rows of `source` and `source_size`.

    Uses water-filling: redistributing the excess of capped sources converges to a single level of
    words per unit of weight. Sources reach their cap in order of size / weight, and the final level
    is the maximum obtained by capping any prefix of that order.
    """
    weighted = materialize(_with_source_weights(sources, weights))
    order = [F.col("source_size") / F.col("weight"), F.col("source")]
    totals = with_running_totals(
        weighted.filter("weight > 0"), [], order, ["source_size", "weight"]
    )
    budget = weighted.agg(F.sum("source_size") * float(budget_ratio)).scalar()
    capped_words = (F.col("running_source_size") - F.col("source_size")) * float(
        max_epochs
    )
    uncapped_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    level = totals.select(
        ((budget - capped_words) / uncapped_weight).alias("level")
    ).agg(F.max("level"))
    allocation = F.col("weight") * F.zeroifnull(level.scalar())
    target = F.least(allocation, F.col("source_size") * float(max_epochs))
    return weighted.select("source", "source_size", target.alias("target"))


def _draw_exponential(seed: int) -> Column:
    """Return a standard exponential variate determined only by the document id and the seed."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    return -F.ln(uniform)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (`doc_id`, `text`, `source`) the mix includes.

    A budget of `budget_ratio` times the total word count is allocated to sources by weight. Each
    target is capped at `max_epochs` times the source's size, and the excess is redistributed to the
    other sources. `weights` is either a mapping of source to weight (0 if absent) or a sequence
    cycled over the sources in code point order, null last. `quality` is a document's sampling
    weight and defaults to its lexical diversity.

    Returns `doc_id`, `source`, `size` (words), `source_size`, `target`, `copies` and `taken`.
    Documents are never truncated, regardless of length. The one at the cutoff is included if at
    least half of it fits, so a source misses its target by at most half a document.

    A null source is treated as its own source. Documents without words are never selected. Those
    with null, NaN or non-positive quality sort last, with ties broken by id. Rows are deduplicated
    by id, not by text, and rows with a null id are dropped. Empty input gives an empty plan, and
    other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_ratio, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and no weight, budget or epoch limit may be negative"
        )
    quality_col = F.lit(None) if quality is None else quality
    tokenized = deduplicate_by_id(docs).select(
        "doc_id",
        "source",
        split_words(sanitize_text()).alias("words"),
        quality_col.cast("double").alias("given"),
    )
    weight = F.nanvl(
        lexical_diversity(F.col("words")) if quality is None else "given", F.lit(0.0)
    )
    sort_key = F.try_divide(_draw_exponential(seed), F.greatest(weight, F.lit(0.0)))
    doc_sizes = materialize(
        tokenized.select(
            "doc_id",
            "source",
            F.size("words").cast("long").alias("size"),
            sort_key.alias("key"),
        )
    )

    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = measured(
        compute_source_targets(sources, weights, budget_ratio, max_epochs)
    )
    running_totals = with_running_totals(
        doc_sizes, ["source"], [F.col("key").asc_nulls_last(), "doc_id"], ["size"]
    )
    full_epochs = F.floor(F.col("target") / F.col("source_size"))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    in_partial_epoch = F.col("running_size") - F.col("size") / 2 <= remainder
    copies = F.when(
        F.col("size") > 0, full_epochs + in_partial_epoch.cast("long")
    ).otherwise(0)
    return (
        lookup_join(running_totals, targets, ["source"], nulls_match=True)
        .select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to the plan, with `epoch` numbering its copies from 1."""
    copies_col = make_unique_column_name(docs, "copies")
    copy_counts = measured(
        plan.filter("copies > 0").select("doc_id", F.col("copies").alias(copies_col))
    )
    selected = lookup_join(deduplicate_by_id(docs), copy_counts, ["doc_id"], "inner")
    return selected.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)
