"""Source mixing to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two full copies of every document plus a sample for the
remaining 0.4. A document's inclusion probability is proportional to its importance, capped at 1. Documents at the cap
are always included. The rest are ranked by the odds of a uniform random number divided by the odds of their inclusion
probability, and the lowest ranks are selected. Like the target, the sample size is measured in words: the sample ends
at the document that brings it closest to the target.

This yields one rank cutoff per source, so texts are filtered within their partitions and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterflight.functions.sql import extend, finite_or_null, aggregate_by
from afterflight.llm.corpus import WORD_COUNT_EXPR, let_expr, uniform
from afterflight.plans.staging import collect_at_most, materialize, create_local_df

# The broadcast plan has one row per source, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000
# Importance is quantized to this many steps per power of two to keep its histogram small.
_STEPS = 8

Source = str | None
SourceWeights = Mapping[Source, float]


def allocate_source_targets(
    sizes: Mapping[Source, int], weights: SourceWeights, budget: float, max_copies: int
) -> dict[Source, float]:
    """Allocate the budget by weight, capping each source at ``max_copies`` times its size.

    Any excess is redistributed to the other sources. Sources without a weight get a target of 0. If all sources are
    capped, the remaining budget is unused.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights are finite and not negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (name for name in sizes if weights.get(name)),
        key=lambda name: sizes[name] / weights[name],
    )
    remaining_weight = math.fsum(weights[name] for name in weighted_sources)
    for name in weighted_sources:
        fair_share = budget * weights[name] / max(remaining_weight, weights[name])
        targets[name] = float(min(max_copies * sizes[name], fair_share))
        budget = budget - targets[name]
        remaining_weight = remaining_weight - weights[name]
    return targets


def plan_mixture(
    docs: DataFrame,
    weights: SourceWeights | Callable[[Sequence[Source]], SourceWeights],
    budget_share: float = 1.0,
    max_copies: int = 3,
    size: str = WORD_COUNT_EXPR,
    importance: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` maps ``source`` values to weights, or is a callable that builds that mapping from the list of sources,
    sorted by code point with null last. The budget is ``budget_share`` times the total size. ``size`` and
    ``importance`` are SQL expressions. Importance defaults to size, and ``"1"`` samples uniformly within each source.
    Each source is within half a document of its target, and the result is independent of partitioning and row order.

    Null is treated as a regular source. Null and empty texts have size 0 and get only the full copies, as do documents
    without a positive importance. Rows with the same id and size, including null ids, are sampled as one document.
    Other columns are preserved in the struct, and empty input returns no rows.
    """
    if budget_share < 0 or max_copies < 1:
        raise ValueError("The budget is not negative, and at least one copy is allowed")
    rows = _add_sampling_columns(docs, size, importance, seed)
    doc_stats = materialize(rows.drop("document"))
    plan = _plan_full_copies(doc_stats, weights, budget_share, max_copies)
    plan = materialize(_join_plan(plan, _solve_inclusion_scales(doc_stats, plan)))
    plan = materialize(
        _join_plan(plan, _find_rank_cutoffs(_add_pareto_rank(doc_stats, plan)))
    )
    copies_expr = "whole + int(coalesce(rank <= cut_off, false)) AS copies"
    return _add_pareto_rank(rows, plan).selectExpr(
        "document", "size", "source_size", "target", copies_expr
    )


def apply_mixture_plan(plan: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mixture`` into the original columns, repeating each row ``copies`` times."""
    return plan.selectExpr("inline(array_repeat(document, copies))")


def _add_sampling_columns(
    docs: DataFrame, size: str, importance: str | None, seed: int
) -> DataFrame:
    rows = docs.selectExpr(
        "struct(*) AS document",
        "string(source) AS source",
        f"greatest(bigint({size}), 0L) AS size",
        f"double({importance or 'NULL'}) AS importance",
    )
    quantized_expr = f"pow(2, rint({_STEPS} * log2({finite_or_null('importance') if importance else 'size'})) / {_STEPS})"
    random_expr = uniform("document.doc_id", "size", str(int(seed)))
    return extend(
        rows,
        {"importance": f"IF(size > 0, {quantized_expr}, NULL)", "draw": random_expr},
    )


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    broadcast_plan = F.broadcast(plan.withColumnRenamed("source", "planned"))
    return df.join(broadcast_plan, F.expr("source <=> planned"), "left").drop("planned")


def _plan_full_copies(
    doc_stats: DataFrame,
    weights: SourceWeights | Callable,
    budget_share: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's target, number of full copies (``whole``) and the ``remainder`` to fill by sampling."""
    totals = aggregate_by(
        doc_stats, ["source"], {"size": "sum(size)", "n_docs": "count(*)"}
    )
    sources = sorted(
        collect_at_most(totals, MAX_SOURCES, "sources"),
        key=lambda row: (row.source is None, row.source),
    )
    sizes = {row.source: row.size for row in sources}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_source_targets(
        sizes, weights, budget_share * sum(sizes.values()), max_copies
    )
    plan_rows = []
    for name, size, n_docs in sources:
        full_copies, remainder = divmod(targets[name], size or 1)
        plan_rows.append(
            (name, size, n_docs, targets[name], int(full_copies), remainder)
        )
    schema = "source string, source_size bigint, n_docs bigint, target double, whole int, remainder double"
    return create_local_df(doc_stats.sparkSession, plan_rows, schema)


def _solve_inclusion_scales(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Solve for the per-source ``scale`` at which the expected sample size equals the remainder.

    Inclusion probabilities are ``min(1, scale * importance)``. Each candidate scale assumes that all documents above
    some importance have probability 1. A wrong assumption underestimates the scale, so the maximum is the solution.
    """
    histogram = aggregate_by(
        doc_stats.filter("importance > 0"),
        ["source", "importance"],
        {"size": "sum(size)"},
    )
    window = "OVER (PARTITION BY source ORDER BY importance)"
    size_above = f"sum(size) OVER (PARTITION BY source) - sum(size) {window}"
    scales = extend(
        _join_plan(histogram, plan),
        {"scale": f"(remainder - ({size_above})) / sum(size * importance) {window}"},
    )
    return aggregate_by(scales, ["source"], {"scale": "max(scale)"})


def _add_pareto_rank(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the Pareto ``rank``, which is 0 for always-included documents and null for those that cannot be sampled."""
    odds_ratio = "try_divide(draw * greatest(1 - chance, 0), (1 - draw) * chance)"
    return extend(
        _join_plan(df, plan),
        {"rank": let_expr("chance", "scale * importance", odds_ratio)},
    )


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the highest rank included in each source's sample.

    Ranks are bucketed into ``sqrt(n_docs)`` bands, and only the band where the cumulative size crosses the remainder
    is sorted. No task has to process more of a source than its band totals or that one band.
    """
    ranks = extend(
        ranked.filter("rank IS NOT NULL"),
        {"band": "ceil(sqrt(n_docs) * (1 - 1 / (1 + rank)))"},
    )
    aggregations = {
        "size": "sum(size)",
        "rank": "max(rank)",
        "remainder": "max(remainder)",
    }
    cumulative_size = "sum(size) OVER (PARTITION BY source ORDER BY rank)"
    bands = materialize(
        extend(
            aggregate_by(ranks, ["source", "band"], aggregations),
            {"reached": cumulative_size},
        )
    )
    boundary_bands = bands.filter("reached - size <= remainder AND remainder < reached")
    boundary_bands = boundary_bands.selectExpr(
        "source", "band AS open_band", "reached - size AS before"
    )
    boundary_rows = _join_plan(ranks, boundary_bands).filter("band = open_band")
    size_by_rank = aggregate_by(
        boundary_rows, ["source", "rank", "remainder", "before"], {"size": "sum(size)"}
    )
    boundary_selected = extend(
        size_by_rank, {"reached": f"before + {cumulative_size}"}
    ).filter("reached - size / 2 <= remainder")
    selected = (
        bands.filter("reached <= remainder")
        .select("source", "rank")
        .union(boundary_selected.select("source", "rank"))
    )
    return aggregate_by(selected, ["source"], {"cut_off": "max(rank)"})
