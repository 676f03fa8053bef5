"""Mix data sources using weights that vary over the course of training.

A *schedule* lists a source's weight at evenly spaced points from the start of training to the
end, with linear interpolation between them. Its integral determines the source's share of the
budget, and its cumulative integral the number of words consumed over time. Each occurrence of a
document is positioned where that cumulative word count reaches the document's midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import draws
from tillwatch.llm.support import documents
from tillwatch.llm.support.running_totals import with_exclusive_prefix_sum
from tillwatch.llm.support.workspace import Workspace, persist_result
from tillwatch.operators import ordering


def assign_schedules(
    docs_df: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return `source` and `schedule`, assigning `schedules` round-robin to sources in code point order, nulls last."""
    sources_df = persist_result(
        docs_df.select("source").distinct().withColumn("all", F.lit(0)), "sources"
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule = F.get(schedule_array, (F.col("place") % len(schedules)).cast("int"))
    return ordering.with_row_index(sources_df, "all", "source").select(
        "source", schedule.alias("schedule")
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _integrate_schedules(schedules_df: DataFrame) -> DataFrame:
    """Return each source's `key`, `knots`, cumulative integral `areas` and mean `weight`."""
    weights = F.col("schedule").cast("array<double>")
    is_valid = F.forall(
        weights,
        lambda weight: weight.isNotNull() & (weight >= 0) & (weight < float("inf")),
    )
    validated_weights = F.when(is_valid, weights).otherwise(
        F.raise_error("Weights must be finite and not negative")
    )
    knots_df = (
        schedules_df.filter(F.size(weights) > 0)
        .groupBy(_source_key())
        .agg(F.max(validated_weights).alias("knots"))
    )
    knots_df = knots_df.withColumn(
        "knots", F.expr("if(size(knots) = 1, knots || knots, knots)")
    )

    def add_segment(areas: Column, end: Column) -> Column:
        return F.array_append(
            areas, areas[end - 1] + (F.col("knots")[end - 1] + F.col("knots")[end]) / 2
        )

    num_segments = F.size("knots") - 1
    areas = F.aggregate(F.sequence(F.lit(1), num_segments), F.lit([0.0]), add_segment)
    return knots_df.withColumn("areas", areas).withColumn(
        "weight", F.array_max("areas") / num_segments
    )


def _inverse_cdf(fraction: Column) -> Column:
    """Return the training progress, from 0 to 1, at which `fraction` of a source's word budget is consumed."""
    target_area = fraction * F.array_max("areas")
    segment = F.size(
        F.filter(
            F.slice("areas", 2, F.size("areas") - 2), lambda area: area < target_area
        )
    )
    start = F.col("knots")[segment]
    end = F.col("knots")[segment + 1]
    remaining = target_area - F.col("areas")[segment]
    # Solve start * x + (end - start) * x^2 / 2 = remaining, using the form that also holds for constant weights.
    offset = F.try_divide(
        2 * remaining,
        start
        + F.sqrt(F.greatest(start * start + 2 * (end - start) * remaining, F.lit(0.0))),
    )
    return (segment + F.least(F.zeroifnull(offset), F.lit(1.0))) / (F.size("knots") - 1)


def _allocate_word_budgets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Return each source's word budget, redistributing any shortfall until no source exceeds its capacity."""
    budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    capacity = F.col("source_size") * float(max_epochs)
    scale = 0.0
    prev_num_capped = -1
    while True:
        is_capped = capacity < F.col("weight") * scale
        num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(capacity, F.col("weight") * scale)
        scale = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def plan(
    docs_df: DataFrame,
    schedules_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = draws.SEED,
) -> DataFrame:
    """Plan how often and when to sample each document (`doc_id`, `text`, `source`), given per-source schedules.

    The budget is `budget_share` times the corpus word count, and each document is sampled at most
    `max_epochs` times. Each source is cycled through in a seeded order while the next document's
    midpoint falls within its target, so it misses the target by at most half a document.

    Returns `doc_id`, `source`, `size` and `source_size` in words, the source's `target`, the number
    of words `taken`, and `positions`: the training progress, from 0 to 1, of each occurrence.

    A null source is treated as a regular source, and sources without a schedule have zero weight.
    Null texts and texts with no words have size 0 and are not sampled. Null and duplicate IDs are
    handled as in `documents.deduplicate_by_id`. Empty input produces an empty result.
    """
    sizes_df = documents.deduplicate_by_id(
        docs_df.select(documents.doc_id(), documents.text(), "source")
    ).select(
        "doc_id",
        _source_key(),
        F.regexp_count("text", F.lit(documents.WORD_PATTERN))
        .cast("long")
        .alias("size"),
        draws.uniform_hash("curriculum", "doc_id", seed=seed).alias("lot"),
    )
    with Workspace(docs_df.sparkSession, "curriculum") as workspace:
        sizes_df = workspace.store(sizes_df)
        sources_df = sizes_df.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources_df = workspace.store(
            sources_df.join(_integrate_schedules(schedules_df), "key", "left").fillna(
                {"weight": 0.0}
            )
        )
        sources_df = sources_df.withColumn(
            "target", _allocate_word_budgets(sources_df, budget_share, max_epochs)
        )
        offsets_df = with_exclusive_prefix_sum(
            sizes_df, "key", ["lot", "doc_id"], "size", workspace
        ).join(sources_df, "key")

        first_midpoint = F.col("before") + F.col("size") / 2
        epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
        midpoints = F.transform(
            epochs, lambda epoch: first_midpoint + epoch * F.col("source_size")
        )
        sampled_midpoints = F.filter(
            midpoints,
            lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0),
        )
        plan_df = offsets_df.select(
            *("doc_id", "key.source", "size", "source_size", "target"),
            (F.size(sampled_midpoints) * F.col("size")).alias("taken"),
            F.transform(
                sampled_midpoints,
                lambda midpoint: _inverse_cdf(midpoint / F.col("target")),
            ).alias("positions"),
        )
        return persist_result(plan_df, "mix")


def order_by_curriculum(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the documents with all their columns, once per occurrence in `plan_df`, range-sorted by position."""
    rows_df = documents.deduplicate_by_id(docs_df).select(
        "doc_id", F.struct("*").alias("row")
    )
    positions_df = plan_df.select("doc_id", F.explode("positions").alias("position"))
    return (
        rows_df.join(positions_df, "doc_id")
        .orderBy("position", "doc_id")
        .select("row.*")
    )
