"""Mix sources using weights that vary over the course of training, with native DataFrame functions only.

The integral of a source's weight schedule determines its share of the word budget. Its cumulative
demand at any point in training is its target times the schedule's CDF. Each source's documents are
queued once per epoch, and each is placed where the cumulative demand reaches its midpoint.
Sorting by these positions interleaves the sources according to their schedules.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    posexplode,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from daywatch.llm.tables import get_qualified_columns, broadcast_if_small
from daywatch.llm.texts import word_count
from daywatch.operators.ordering import with_running_totals, with_position
from daywatch.workspace import materialize

_HASH_BUCKET_BITS = 12


def assign_schedules_round_robin(
    documents: DataFrame, templates: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign the schedule `templates` to sources round-robin, in code point order with nulls last."""
    sources = with_position(
        materialize(documents.select("source").distinct()),
        [],
        ["source IS NULL", "source"],
    )
    template_idx = ((col("position") - 1) % len(templates)).cast("int")
    return sources.select(
        "source",
        lit([list(map(float, template)) for template in templates])[template_idx].alias(
            "weights"
        ),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Keep one schedule per source and add `areas`, its cumulative trapezoidal integral with unit spacing."""
    clamped_weights = transform(
        F.max("weights"), lambda weight: greatest(nanvl(weight, lit(0.0)), lit(0.0))
    )
    cleaned = (
        schedules.filter(size("weights") > 0)
        .groupBy("source")
        .agg(clamped_weights.alias("weights"))
    )
    weights = col("weights")
    areas = aggregate(
        sequence(lit(1), size(weights) - 1),
        array(lit(0.0)).cast("array<double>"),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    padded_weights = when(size(weights) == 1, concat(weights, weights)).otherwise(
        weights
    )
    return cleaned.withColumn("weights", padded_weights).withColumn("areas", areas)


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the training position, from 0 to 1, at which a schedule reaches `fraction` of its integral."""
    weights, areas = col("weights"), col("areas")
    area = fraction * element_at(areas, -1)
    interval = size(F.filter(areas, lambda cumulative_area: cumulative_area < area)) - 1
    remainder = area - areas[interval]
    intercept = weights[interval]
    slope = weights[interval + 1] - weights[interval]
    # Solve intercept * t + slope * t ** 2 / 2 = remainder, in a form that is also valid for zero slope.
    offset = (
        2
        * remainder
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * remainder, lit(0.0)))
        )
    )
    return (interval + offset) / (size(weights) - 1)


def _allocate_source_budgets(
    sizes: DataFrame, schedules: DataFrame, budget_ratio: float, most_epochs: float
) -> DataFrame:
    """Allocate the word budget by mean weight, redistributing any excess over a source's cap to the others."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    schedules = _integrate_schedules(schedules)
    scheduled = totals.join(
        schedules.withColumnRenamed("source", "listed"),
        expr("source <=> listed"),
        "left",
    )
    weight = coalesce(element_at("areas", -1) / (size("weights") - 1), lit(0.0))
    sources = materialize(
        scheduled.withColumns(
            {"weight": weight, "cap": col("source_size") * float(most_epochs)}
        )
    )
    total_words = sources.select(F.sum("source_size")).first()[0] or 0

    # Water-filling: sources reach their caps in order of cap / weight. Assuming the wrong number of capped
    # sources can only underestimate the words per unit of weight, so the maximum is the correct level.
    weighted = sources.filter("weight > 0")
    total_cap = weighted.select(F.sum("cap")).first()[0] or 0.0
    uncapped = with_running_totals(
        weighted,
        [],
        ["-cap / weight", "source"],
        {"open_cap": "cap", "open_weight": "weight"},
    )
    level = uncapped.select(
        F.max(
            (budget_ratio * total_words - total_cap + col("open_cap"))
            / col("open_weight")
        )
    ).first()[0]
    target = least(col("cap"), col("weight") * (level or 0.0))
    return sources.select(
        col("source").alias("listed"),
        "source_size",
        target.alias("target"),
        "weights",
        "areas",
    )


def _row_key() -> Column:
    """Build a document key that tolerates duplicate or null ids. Its hash also gives a pseudorandom sort order."""
    return struct(
        xxhash64("doc_id", "source", "text").alias("draw"), "doc_id", "source"
    )


def _with_cumulative_size(sizes: DataFrame) -> DataFrame:
    """Add `queue_end`, the running word count within each source, including the current document.

    Rows are bucketed evenly by the leading bits of their hash, so no task processes an entire source.
    """
    bucket = struct(
        "source", shiftright("key.draw", 64 - _HASH_BUCKET_BITS).alias("number")
    )
    bucketed = sizes.withColumn("stretch", bucket)
    source_window = Window.partitionBy("stretch.source").orderBy("stretch.number")
    bucket_totals = bucketed.groupBy("stretch").agg(F.sum("size").alias("words"))
    offsets = bucket_totals.select(
        "stretch", (F.sum("words").over(source_window) - col("words")).alias("start")
    )
    bucket_window = (
        Window.partitionBy("stretch")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, "stretch").withColumn(
        "queue_end", col("start") + F.sum("size").over(bucket_window)
    )


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    budget_ratio: float = 1.5,
    most_epochs: float = 2,
) -> DataFrame:
    """Compute the training positions at which each row of `documents` (doc_id, source, text) is sampled.

    `schedules` (source, weights) holds each source's weights at evenly spaced points, which are linearly
    interpolated. The budget is `budget_ratio` times the corpus word count, and each source is capped at
    `most_epochs` times its own word count. Documents are sampled whole, in hash order, so a source
    misses its target by at most half a document and the plan is deterministic.

    Returns doc_id, source, size, source_size, target, `positions` (0 to 1, one per occurrence), `key` and
    `slot`, the row's position in its source's queue, which is unique among non-empty rows regardless of id.
    Null is treated as a regular source, and duplicate rows as separate documents. Null or blank texts and
    sources without a schedule are never sampled. Null and negative weights count as 0, and if a source has
    several schedules the maximum is used. However long a document is, it is sampled if the cumulative
    demand reaches its midpoint. Other columns are ignored, and empty input produces an empty plan.
    """
    sizes = materialize(
        documents.select(_row_key().alias("key"), "source", word_count().alias("size"))
    )
    targets = _allocate_source_budgets(sizes, schedules, budget_ratio, most_epochs)
    targets = broadcast_if_small(
        targets,
        expr(
            "coalesce(octet_length(listed), 0) + 16 * coalesce(array_size(weights), 0)"
        ),
    )

    midpoints = transform(
        sequence(lit(0), lit(max(math.ceil(most_epochs) - 1, 0))),
        lambda epoch: epoch * col("source_size") + col("queue_end") - col("size") / 2,
    )
    within_budget = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    positions = transform(
        within_budget, lambda midpoint: _schedule_inverse_cdf(midpoint / col("target"))
    )
    slot = struct("source", "queue_end", "size").alias("slot")
    return (
        _with_cumulative_size(sizes)
        .join(targets, expr("source <=> listed"))
        .select(
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            positions.alias("positions"),
            "key",
            slot,
        )
    )


def _explode_plan(plan: DataFrame) -> DataFrame:
    return plan.select(
        "key", "slot", "size", posexplode("positions").alias("epoch", "position")
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row (doc_id, source, size, epoch, position, slot) per occurrence, sorted by position, then hash."""
    ordered = _explode_plan(plan).orderBy("position", "key")
    return ordered.select(
        "key.doc_id", "key.source", "size", "epoch", "position", "slot"
    )


def apply_curriculum(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents with all their columns, once per occurrence, globally sorted in training order.

    Rows are deduplicated on doc_id, source and text before they are joined to the plan.
    """
    row = struct(*get_qualified_columns(documents).values())
    deduplicated = documents.select(
        _row_key().alias("key"), row.alias("row")
    ).dropDuplicates(["key"])
    return (
        _explode_plan(plan)
        .join(deduplicated, "key")
        .orderBy("position", "key")
        .select("row.*")
    )
