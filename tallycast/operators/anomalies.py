"""Anomaly detection for gap-free time series. Each series is processed independently."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numbers import safe_divide
from tallycast.operators.series import (
    cast_value_to_double,
    series_length,
    rolling_mean,
    rolling_std,
    full_series_window,
)
from tallycast.operators.solving import solver_udf, repartition_series
from tallycast.solvers import isolation

_ROUNDING_TOLERANCE = 1e-11


def detect_zscore_anomalies(
    series: DataFrame, keys: Sequence[str] = (), window: int = 8, threshold: float = 2.0
) -> DataFrame:
    """Add `rolling_mean`, `rolling_std`, `z_score`, and a `z_flag` for |z| above `threshold`.

    The score is null and the flag is false when the window is incomplete or has zero variance.
    The window includes the current period, so no score exceeds (window - 1) / sqrt(window):
    with eight periods, a threshold of 2.5 or more flags nothing.
    """
    z_score = safe_divide(F.col("value") - F.col("rolling_mean"), F.col("rolling_std"))
    # Repeated prices can put a score exactly on the threshold; rounding error must not flag it.
    exceeds_threshold = F.abs(z_score) > threshold + _ROUNDING_TOLERANCE
    return (
        cast_value_to_double(series)
        .withColumns(
            {
                "rolling_mean": rolling_mean(keys, window),
                "rolling_std": rolling_std(keys, window),
            }
        )
        .withColumns(
            {"z_score": z_score, "z_flag": F.coalesce(exceeds_threshold, F.lit(False))}
        )
    )


def detect_isolation_forest_anomalies(
    series: DataFrame,
    keys: Sequence[str] = (),
    contamination: float = 0.05,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Add `isolation_score` and `isolation_flag` from an isolation forest fitted per series.

    Time order is ignored. The flag marks scores strictly above the series' interpolated
    1 - `contamination` quantile, so a constant series has no anomalies.
    """
    solver_params = {"trees": n_trees, "sample_size": sample_size, "seed": seed}
    score_udf = solver_udf(isolation.scores_batch, "array<double>", **solver_params)
    non_key_cols = [name for name in series.columns if name not in keys]
    grouped_df = (
        cast_value_to_double(series)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(non_key_cols)).alias("rows"))
    )
    # The quantile lies between adjacent sorted scores, so comparing with the lower one is equivalent.
    cutoff_index = F.floor((F.size("scores") - 1) * (1 - Decimal(str(contamination))))
    return (
        repartition_series(grouped_df.filter(F.size("rows") > 0), keys)
        .withColumn("scores", score_udf("rows.value"))
        .withColumn("cut", F.get(F.sort_array("scores"), cutoff_index.cast("int")))
        .select(
            *keys, "cut", F.inline(F.arrays_zip("rows", "scores")).alias("row", "score")
        )
        .select(
            *keys,
            "row.*",
            F.col("score").alias("isolation_score"),
            (F.col("score") > F.col("cut")).alias("isolation_flag"),
        )
    )


def detect_anomalies(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the z-score and isolation forest scores and flags, with a `flagged_by` summary."""
    isolation_flag = F.col("isolation_flag")
    z_flag = F.col("z_flag")
    flagged_by = (
        F.when(isolation_flag & z_flag, "both")
        .when(isolation_flag, "isolation")
        .when(z_flag, "zscore")
    )
    flags_df = detect_isolation_forest_anomalies(
        detect_zscore_anomalies(series, keys), keys
    )
    return flags_df.withColumn("flagged_by", flagged_by.otherwise("neither"))


def summarize_detector_agreement(
    flags_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count periods in `detect_anomalies` output: in total, flagged by each detector and by both."""
    conditions: dict[str, Column] = {
        "n_periods": F.lit(True),
        "n_zscore": F.col("z_flag"),
        "n_isolation": F.col("isolation_flag"),
        "n_both": F.col("z_flag") & F.col("isolation_flag"),
    }
    counts = (
        F.count_if(condition).cast("int").alias(name)
        for name, condition in conditions.items()
    )
    return flags_df.groupBy(*keys).agg(*counts)


def with_flag_counts(
    flags_df: DataFrame, flag_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the per-series counts `n_periods` and `n_anomalies` to every row."""
    n_anomalies = F.count_if(F.col(flag_col)).over(full_series_window(keys)).cast("int")
    return flags_df.withColumns(
        {"n_periods": series_length(keys), "n_anomalies": n_anomalies}
    )
