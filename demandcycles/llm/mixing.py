"""Mix sources to target weights using Pareto order sampling (Rosén 1997)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.llm.text import null_safe_hash, unwrap_rows, wrap_rows
from demandcycles.operators.ranking import running_total
from demandcycles.runtime import broadcast_if_small, materialize

WEIGHT_CYCLE = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_COPIES = 2
LENGTH_BIAS = 0.5


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame | Sequence[float] = WEIGHT_CYCLE,
    budget_share: float = BUDGET_RATIO,
    max_copies: int = MAX_COPIES,
    length_bias: float = LENGTH_BIAS,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``inclusion`` and ``copies`` to every document.

    The budget, ``budget_share`` times the total size, is allocated by :func:`compute_source_targets`.
    Each document first gets ``floor(target / source_size)`` copies. The remainder of the target is
    filled by sampling documents for one extra copy, with an ``inclusion`` probability proportional to
    ``size ** length_bias`` and capped at 1. Documents are ranked by random odds divided by inclusion
    odds, and the sample is the prefix of that ranking whose total size is closest to the remainder.
    Each source therefore ends up within half a document of its target.

    Sampling is deterministic: random values are hashes of ``seed``, ``doc_id`` and size. Rows with the
    same source, ID and size (including duplicate rows) tie and are sampled together, like one larger
    document. Null sizes are treated as 0, and documents of size 0 get no copies. Null sources and IDs
    are treated as ordinary values. Documents are never split. Empty input returns no rows. Other
    columns pass through unchanged unless their names collide with the added columns.

    Only IDs and sizes are shuffled, and running totals for large sources are computed over sorted ranges.
    """
    size = F.coalesce(size, F.lit(0)).cast("long")
    rows = wrap_rows(
        docs,
        group=null_safe_hash("source"),
        source=F.col("source"),
        draw=null_safe_hash("doc_id"),
        size=size,
    )
    doc_sizes = materialize(rows.select("group", "source", "draw", "size"))
    totals_by_size = materialize(
        doc_sizes.groupBy("group", "source", "size").agg(F.sum("size").alias("volume"))
    )
    sources = totals_by_size.groupBy("source").agg(F.sum("volume").alias("source_size"))

    base_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sampling_plans = compute_source_targets(
        sources, weights, budget_share, max_copies
    ).select(
        null_safe_hash("source").alias("group"),
        "source_size",
        "target",
        base_copies.alias("whole"),
        (F.col("target") - base_copies * F.col("source_size")).alias("rest"),
    )
    sampling_plans = broadcast_if_small(sampling_plans)
    size_weight = F.pow("size", float(length_bias))
    sampling_plans = broadcast_if_small(
        _with_inclusion_scale(
            totals_by_size.join(sampling_plans, "group"),
            size_weight,
            sampling_plans.columns,
        )
    )

    inclusion = F.when(
        F.col("size") > 0, F.least(F.col("scale") * size_weight, F.lit(1.0))
    ).otherwise(0.0)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "draw", "size"), 12) + 0.5
    ) / 2.0**52
    rank = F.when(inclusion > 0, uniform / (1 - uniform) * (1 - inclusion) / inclusion)

    ranks = (
        doc_sizes.join(sampling_plans, "group")
        .groupBy("group", "rest", rank.alias("rank"))
        .agg(F.sum("size").alias("volume"))
    )
    ranks = running_total(
        ranks.dropna(), ["group"], ["rank"], "so_far", F.col("volume")
    )
    sample = ranks.filter(F.col("so_far") - F.col("volume") / 2 < F.col("rest"))
    rank_cutoffs = sample.groupBy("group").agg(F.max("rank").alias("last_rank"))

    is_sampled = F.coalesce(rank <= F.col("last_rank"), F.lit(False))
    return unwrap_rows(
        rows.join(
            broadcast_if_small(sampling_plans.join(rank_cutoffs, "group", "left")),
            "group",
        ),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        inclusion=inclusion,
        copies=F.when(
            F.col("size") > 0, F.col("whole") + is_sampled.cast("long")
        ).otherwise(0),
    )


def repeat_rows(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in ``copies_column``."""
    return unwrap_rows(
        wrap_rows(
            df,
            copy=F.explode(F.array_repeat(F.lit(0), F.col(copies_column).cast("int"))),
        )
    )


def compute_source_targets(
    sources: DataFrame,
    weights: DataFrame | Sequence[float],
    budget_share: float,
    max_copies: int,
) -> DataFrame:
    """Add a ``target`` size to each (``source``, ``source_size``) row.

    The budget is allocated by weight. Each target is capped at ``max_copies`` times the source size,
    and the excess is redistributed until no target exceeds its cap. ``weights`` is either a DataFrame
    of (``source``, ``weight``), where duplicate sources are summed and missing ones default to 0, or a
    sequence of weights assigned round-robin to the sources in code point order, nulls last.
    """
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(null_safe_hash("source").alias("group")).agg(
            F.sum("weight").alias("weight")
        )
        weighted = sources.withColumn("group", null_safe_hash("source")).join(
            source_weights, "group", "left"
        )
    else:
        numbered = running_total(
            sources, [], [F.col("source").asc_nulls_last()], "place"
        )
        weight_cycle = F.lit([float(weight) for weight in weights])
        weighted = numbered.withColumn(
            "weight", weight_cycle[(F.col("place") - 1) % len(weights)]
        )
    weight = F.col("weight")
    max_target = max_copies * F.col("source_size").cast("double")
    weighted = materialize(
        weighted.select(
            "source", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
        )
    )

    # Water-filling: each iteration caps more sources, until the uncapped ones can absorb the remaining budget.
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (size_per_weight * weight >= max_target)
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_size_per_weight = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight * (
            1 + 1e-12
        ):
            return weighted.withColumn(
                "target", F.least(size_per_weight * weight, max_target)
            )
        size_per_weight = next_size_per_weight


def _with_inclusion_scale(
    totals_by_size: DataFrame, size_weight: Column, plan_columns: Sequence[str]
) -> DataFrame:
    """Compute the per-source ``scale`` at which the expected sampled size equals the remainder, ``rest``.

    Inclusion probabilities are ``min(1, scale * size_weight)``. Fixing the largest documents at
    probability 1 and spreading the remaining budget over the others gives a lower bound on the scale,
    and the largest such bound is exact. The window stays small: each source has one row per distinct
    size, which is fewer than ``sqrt(2 * source_size)`` rows.
    """
    source_window = Window.partitionBy("group").orderBy(size_weight, "size")
    larger_docs_size = F.col("source_size") - F.sum("volume").over(source_window)
    lower_bound = F.try_divide(
        F.col("rest") - larger_docs_size,
        F.sum(F.col("volume") * size_weight).over(source_window),
    )
    return (
        totals_by_size.withColumn("scale", lower_bound)
        .groupBy(*plan_columns)
        .agg(F.max("scale").alias("scale"))
    )
