"""Feature encoding, scaling and correlation.

Features are a mapping from names to double expressions rather than DataFrame columns: names come
from the data, and Spark would confuse `basement_yes` with `basement_YES`. Fitted parameters
(fill values, levels, scales) are a few values per feature and are embedded in later query plans as
literals, so applying them needs no join and also works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import (
    get_columns_by_category,
    deduplicate_column_names,
    named,
)
from tallycast.operators.cleaning import (
    compute_column_means,
    impute_numeric,
    impute_text,
)
from tallycast.operators.reshaping import MAX_COLUMNS, collect_pivot_values, melt
from tallycast.operators.solving import sum_over_rows
from tallycast.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    create_local_df,
)
from tallycast.solvers.sums import products

Features = Mapping[str, Column]


def numeric_features(columns: Sequence[str]) -> Features:
    """Build features from numeric columns that have no missing values."""
    return {name: named(name).cast("double") for name in columns}


def as_array(features: Features) -> Column:
    """Assemble the features into an array of doubles, preserving their order."""
    return F.array(*features.values()).cast("array<double>")


def as_vector(features: Features) -> Column:
    """Assemble the features into an MLlib vector."""
    return array_to_vector(as_array(features))


def to_long_features(
    df: DataFrame, id_cols: Sequence[str], **feature_sets: Features
) -> DataFrame:
    """Return long format: one row per input row and `feature`, with one column per feature set."""
    names = F.array(*map(F.lit, next(iter(feature_sets.values())))).cast(
        "array<string>"
    )
    arrays = [as_array(features).alias(name) for name, features in feature_sets.items()]
    wide_df = df.select(*id_cols, names.alias("feature"), *arrays)
    return wide_df.select(*id_cols, F.inline(F.arrays_zip("feature", *feature_sets)))


def to_wide_features(
    df: DataFrame, id_cols: Sequence[str], features: Features
) -> DataFrame:
    """Return `id_cols` and one column per feature. Names differing only in case are numbered."""
    names = deduplicate_column_names(features, taken=id_cols)
    return df.select(
        *id_cols, *(value.alias(name) for name, value in zip(names, features.values()))
    )


def _level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    group_cols = ("column_name", "level")
    return melt(df, columns, "string", names=group_cols).groupBy(*group_cols).count()


def one_hot_encode_long(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """One-hot encode in long format. Levels stay in a DataFrame, so cardinality is not limited.

    Each column's smallest level is dropped. Returns one row per input row and remaining level, with
    `id_cols`, the `feature` name, its 0/1 `indicator`, and `n_ones`, the row count for that level.
    """
    counts = materialize(_level_counts(df, columns))
    reference_levels = counts.groupBy("column_name").agg(
        F.min("level").alias("smallest")
    )
    # Safe to broadcast: one row per listed column, regardless of table size.
    levels = counts.join(F.broadcast(reference_levels), "column_name").where(
        "level > smallest"
    )
    long_df = melt(df, columns, "string", id_cols)
    return long_df.join(broadcast_if_small(levels), "column_name").select(
        *id_cols,
        F.concat_ws("_", "column_name", "level").alias("feature"),
        F.col("value").eqNullSafe(F.col("level")).cast("int").alias("indicator"),
        F.col("count").alias("n_ones"),
    )


@dataclass(frozen=True)
class Encoding:
    """Mean imputation for numeric columns and one-hot encoding for string columns.

    Each level except a column's smallest gets a 0/1 indicator named `<column>_<level>`.
    """

    means: dict[str, float | None]
    levels: dict[str, list[str]]
    text_fills: dict[str, str | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        exclude: Sequence[str] = (),
        fill_text: bool = False,
        max_levels: int = MAX_COLUMNS,
    ) -> "Encoding":
        """Fit the encoding on all numeric and string columns not in `exclude`.

        With `fill_text`, null strings are imputed with the mode; otherwise they encode as all zeros.
        Each level becomes a separate expression, so exceeding `max_levels` raises an error.
        """
        numeric_cols, text_cols = (
            get_columns_by_category(df, category, exclude)
            for category in ("numeric", "text")
        )
        means, level_rows = run_concurrently(
            df.sparkSession,
            lambda: compute_column_means(df, numeric_cols),
            lambda: (
                collect_pivot_values(_level_counts(df, text_cols), max_levels)
                if text_cols
                else []
            ),
        )
        counts = {name: {} for name in text_cols}
        for column, level, count in level_rows:
            counts[column][level] = count
        modes = {
            name: max(level_counts, key=level_counts.get, default=None)
            for name, level_counts in counts.items()
        }
        levels = {name: list(level_counts) for name, level_counts in counts.items()}
        return cls(means, levels, modes if fill_text else {})

    def numbers(self) -> Features:
        """Return the mean-imputed numeric features. Nulls remain in columns with no fitted mean."""
        return {name: impute_numeric(name, mean) for name, mean in self.means.items()}

    def indicators(self) -> Features:
        indicators = {}
        for column, levels in self.levels.items():
            imputed = impute_text(column, self.text_fills.get(column))
            for level in levels[1:]:
                name = f"{column}_{level}"
                if name in indicators or name in self.means:
                    raise ValueError(
                        f"Two features would be named {name!r}; rename a column"
                    )
                indicators[name] = imputed.eqNullSafe(level).cast("double")
        return indicators

    def features(self, exclude: Sequence[str] = ()) -> Features:
        """Return the model inputs: numeric features with a fitted mean, then the indicators."""
        excluded = {
            *exclude,
            *(name for name, mean in self.means.items() if mean is None),
        }
        all_features = {**self.numbers(), **self.indicators()}
        return {
            name: feature
            for name, feature in all_features.items()
            if name not in excluded
        }


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and population standard deviation over `n_rows` rows."""

    n_rows: int
    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Features) -> "Scaling":
        """Fit in a single pass with one aggregate. A feature containing nulls has no mean."""
        # The literal prevents an empty vector; grouping makes empty input produce no summary row.
        values = [F.coalesce(value, F.lit(np.nan)) for value in features.values()] or [
            F.lit(0.0)
        ]
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summary = metrics.summary(array_to_vector(F.array(*values)))
        summary_rows = df.groupBy(F.lit(True)).agg(summary).collect()
        means = dict.fromkeys(features)
        stddevs = dict.fromkeys(features, 0.0)
        if not summary_rows:
            return cls(0, means, stddevs)
        n_rows, *stats = summary_rows[0][1]
        for name, mean, variance, min_value, max_value in zip(features, *stats):
            # A constant feature's computed mean can have rounding error, which scaling would amplify.
            if min_value == max_value:
                means[name] = float(min_value)
            elif not np.isnan(mean):
                means[name] = float(mean)
                stddevs[name] = float(np.sqrt(variance * (n_rows - 1) / n_rows))
        return cls(n_rows, means, stddevs)

    def apply(self, features: Features) -> Features:
        """Standardize the features. A standard deviation of 0 is treated as 1, so constants become 0."""
        return {
            name: (feature - F.lit(self.means[name])) / (self.deviations[name] or 1.0)
            for name, feature in features.items()
        }


def correlations(df: DataFrame, features: Features) -> tuple[Scaling, pd.DataFrame]:
    """Return the fitted scaling and a local Pearson correlation matrix of non-constant features."""
    scaling = Scaling.fit(df, features)
    scaled_features = scaling.apply(
        {name: f for name, f in features.items() if scaling.deviations[name]}
    )
    matrix = np.empty((0, 0))
    if scaled_features:
        matrix = (
            sum_over_rows(df, scaled_features.values(), products) / scaling.n_rows
        ).clip(-1, 1)
    return scaling, pd.DataFrame(
        matrix, index=list(scaled_features), columns=list(scaled_features)
    )


def correlation_matrix(df: DataFrame, features: Features) -> DataFrame:
    """Return Pearson's r for every ordered pair of features, or null if either is constant.

    Features are expected to have no missing values.
    """
    coefficients = correlations(df, features)[1].to_dict()
    pairs = [(a, b, coefficients.get(a, {}).get(b)) for a in features for b in features]
    schema = "feature_a string, feature_b string, correlation double"
    return create_local_df(df.sparkSession, pairs, schema)
