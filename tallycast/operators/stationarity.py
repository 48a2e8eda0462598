"""Unit-root tests for time series grouped by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import record, explode_structs
from tallycast.operators.solving import solver_udf, repartition_series
from tallycast.solvers import unit_root

# MacKinnon's (2010) critical values for one series with a constant, at 1%, 5% and 10%:
# the coefficients of 1, 1/T, 1/T^2 and 1/T^3, where T is the number of regression observations.
CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809, 0.0),
}


def run_stationarity_tests(
    packed_df: DataFrame,
    keys: Sequence[str] = (),
    lags: int | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each packed series' levels and first differences.

    The lag order is selected by AIC unless `lags` is set. A series is considered stationary if its
    p-value is below `alpha`. Results are null if the regression is singular or a perfect fit.
    """
    history = F.col("history")
    n_diffs = F.col("n_periods") - 1
    diffs = F.zip_with(
        F.slice(history, 2, n_diffs),
        F.slice(history, 1, n_diffs),
        lambda curr, prev: curr - prev,
    )
    series_forms = explode_structs(
        record(series_form=form, values=values)
        for form, values in {"level": history, "difference": diffs}.items()
    )
    result_schema = "n_lags int, n_obs int, statistic double, p_value double"
    adf_udf = solver_udf(unit_root.dickey_fuller_batch, result_schema, lags=lags)
    critical_value_exprs = [
        sum(
            coef / F.col("test.n_obs") ** power for power, coef in enumerate(coefs)
        ).alias(name)
        for name, coefs in CRITICAL_VALUES.items()
    ]
    return (
        repartition_series(packed_df, keys)
        .select(*keys, series_forms)
        .withColumns({"n_values": F.size("values"), "test": adf_udf("values")})
        .select(
            *keys,
            "series_form",
            "n_values",
            "test.*",
            *critical_value_exprs,
            (F.col("test.p_value") < alpha).alias("is_stationary"),
        )
    )
