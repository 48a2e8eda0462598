"""Mix data sources according to weights that vary over the training run.

Integrating a source's proportion over time gives its cumulative demand: the number of its words
consumed so far. Each source's documents are shuffled with a seed and repeated in that order every
epoch, and each is positioned at the time when demand reaches its midpoint. Sorting by position
interleaves the sources so that every training interval follows the scheduled mix.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.llm.frames import (
    checkpoint_and_release_shuffle,
    text_or_empty,
    with_row_struct,
    word_count,
)
from tallycast.runtime import create_local_df, get_parallelism

Source = str | None

DEMAND_SCHEMA = """source_key string, source_size long, target double,
    stretches array<struct<demand double, time double, rate double, slope double>>"""


@dataclass(frozen=True)
class MixingSchedule:
    """Per-source weights at the given `times`, which increase from 0 (start) to 1 (end of training).

    Weights are normalized to sum to 1 at each time and linearly interpolated in between. Unlisted
    sources have weight 0.
    """

    weights: Mapping[Source, Sequence[float]]
    times: Sequence[float] = (0.0, 1.0)

    def __post_init__(self):
        if (
            self.times[0] != 0
            or self.times[-1] != 1
            or np.any(np.diff(self.times) <= 0)
        ):
            raise ValueError("The times of a schedule must rise from 0 to 1.")
        if any(
            len(row) != len(self.times) or min(row) < 0 for row in self.weights.values()
        ):
            raise ValueError("Each source needs one weight of 0 or more per time.")

    def shares(self, sources: Sequence[Source]) -> np.ndarray:
        """Return normalized weights with one row per source and one column per time."""
        weights = np.zeros((len(sources), len(self.times)))
        for row, source in zip(weights, sources):
            row[:] = self.weights.get(source, 0)
        totals = weights.sum(axis=0)
        return weights / np.where(totals > 0, totals, 1)


def build_sharpening_schedule(
    weights: Mapping[Source, float], strength: float = 0.2
) -> MixingSchedule:
    """Build a schedule that starts flatter than `weights`, ends sharper and averages exactly to them.

    Each weight starts shifted towards the mean by `strength` times its distance from the mean.
    """
    mean = sum(weights.values()) / max(len(weights), 1)
    return MixingSchedule(
        {
            source: (
                weight + strength * (mean - weight),
                weight - strength * (mean - weight),
            )
            for source, weight in weights.items()
        }
    )


def allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` by weight, redistributing any excess until no allocation exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        per_weight = (budget - caps[is_capped].sum()) / (weights[~is_capped].sum() or 1)
        targets = np.where(is_capped, caps, weights * per_weight)
        if np.all(targets <= caps):
            return targets
        is_capped |= targets > caps


def _build_demand_rows(
    sizes: Mapping[Source, int],
    schedule: MixingSchedule,
    budget: float,
    max_epochs: int,
) -> list[tuple]:
    """Return each source's size, target and increasing demand curve segments, measured in words."""
    times = np.asarray(schedule.times, float)
    shares = schedule.shares(list(sizes))
    areas = (shares[:, :-1] + shares[:, 1:]) / 2 * np.diff(times)
    word_counts = np.array(list(sizes.values()), float)
    targets = allocate_capped_budget(
        areas.sum(axis=1), max_epochs * word_counts, budget * word_counts.sum()
    )
    rows = []
    for (source, size), target, share, area in zip(
        sizes.items(), targets, shares, areas
    ):
        scale = target / (area.sum() or 1)
        preceding_area, slopes = np.cumsum(area) - area, np.diff(share) / np.diff(times)
        segments = [
            (scale * preceding_area[i], times[i], scale * share[i], scale * slopes[i])
            for i in np.flatnonzero(area)
        ]
        rows.append(("" if source is None else f"={source}", size, target, segments))
    return rows


def _time_of_demand(word_offset: Column) -> Column:
    """Solve for the time when demand reaches `word_offset`. Demand is piecewise quadratic in time."""
    segment = F.element_at(F.filter("stretches", lambda s: s.demand <= word_offset), -1)
    remaining = word_offset - segment.demand
    final_rate = F.sqrt(
        F.greatest(segment.rate**2 + 2 * segment.slope * remaining, F.lit(0.0))
    )
    return segment.time + F.zeroifnull(
        F.try_divide(2 * remaining, segment.rate + final_rate)
    )


def plan_mix(
    docs: DataFrame,
    schedule: MixingSchedule | Callable[[list[Source]], MixingSchedule],
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_sources: int = 100_000,
) -> DataFrame:
    """Compute how many times each document is sampled and its positions in the training run.

    `schedule` may be a callable that takes the sources, sorted by code point with null last. The
    mix contains `budget` times the corpus word count. Each source is capped at `max_epochs`; a
    capped source keeps the shape of its schedule, and the excess is redistributed to the others.
    Each source ends within half a document of its target. The result does not depend on how `docs`
    is partitioned.

    Returns one row per input row: `row` (the input columns), size (word count), source_size, target,
    positions (0 to 1, one per sample) and taken (total words sampled). Documents without words are
    never sampled, and duplicate rows count as separate documents. One row per source is collected
    and broadcast, so more than `max_sources` sources raises a ValueError.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    # Bucket rows by hash range (`lot`) so that even the largest source is summed by many tasks.
    bucket_bits = (4 * get_parallelism(spark)).bit_length()
    bucketed_df = with_row_struct(
        docs,
        source_key=F.coalesce(F.concat(F.lit("="), named(source_col)), F.lit("")),
        size=word_count(text),
        draw=F.xxhash64(F.lit(seed), named(id_col), text),
    ).withColumn("lot", F.shiftright("draw", 64 - bucket_bits))
    bucket_stats_df = checkpoint_and_release_shuffle(
        bucketed_df.groupBy("source_key", "lot").agg(F.sum("size").alias("lot_size"))
    )

    totals = (
        bucket_stats_df.groupBy("source_key")
        .agg(F.sum("lot_size"))
        .limit(max_sources + 1)
        .collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"{source_col} has more than {max_sources} values; raise max_sources."
        )
    totals.sort(key=lambda row: (not row.source_key, row.source_key))
    sizes = {key[1:] if key else None: size for key, size in totals}
    schedule = (
        schedule if isinstance(schedule, MixingSchedule) else schedule(list(sizes))
    )
    demand_df = create_local_df(
        spark, _build_demand_rows(sizes, schedule, budget, max_epochs), DEMAND_SCHEMA
    )

    def sum_preceding(
        value_col: str, partition_cols: list[str], *order_cols: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_stats_df = bucket_stats_df.withColumn(
        "lot_start", sum_preceding("lot_size", ["source_key"], "lot")
    )
    offset_in_bucket = sum_preceding("size", ["source_key", "lot"], "draw", "size")
    size = F.col("size")
    midpoint = F.col("middle")
    epoch_size = F.col("source_size")
    n_samples = F.when(
        size > 0, F.ceil((F.col("target") - midpoint) / epoch_size)
    ).otherwise(0)
    return (
        bucketed_df.join(bucket_stats_df, ["source_key", "lot"])
        .withColumn("middle", F.col("lot_start") + offset_in_bucket + size / 2)
        .join(F.broadcast(demand_df), "source_key")
        .select(
            "row",
            "size",
            "source_size",
            "target",
            F.transform(
                F.array_repeat(midpoint, n_samples.cast("int")),
                lambda offset, epoch: _time_of_demand(offset + epoch * epoch_size),
            ).alias("positions"),
            (size * n_samples).alias("taken"),
        )
    )


def build_training_order(plan_df: DataFrame) -> DataFrame:
    """Return `position` and `row` for each sample, range-partitioned and sorted by position."""
    return plan_df.select(F.explode("positions").alias("position"), "row").orderBy(
        "position"
    )
