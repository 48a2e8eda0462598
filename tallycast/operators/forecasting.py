"""Backtesting and forecasting for monthly time series, with one model fitted per key.

The operators take packed series (see `series.pack_series`). Series that are too short for a model
are dropped, except in `forecast_with_history`, which flags them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from statistics import NormalDist
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import record, explode_structs
from tallycast.operators.metrics import error_aggregates, with_series_errors
from tallycast.operators.ordering import is_first_in_group
from tallycast.operators.reshaping import union_with_tag
from tallycast.operators.solving import solver_udf, repartition_series
from tallycast.solvers import arima, boosting, trend


class Forecaster(Protocol):
    """Model interface used by `forecast` and `compare_forecasters`."""

    @property
    def min_periods(self) -> int:
        """Minimum number of periods required to fit the model."""

    def predict(self, start: Column, history: Column, horizon: int) -> Column:
        """Return an array of forecasts for the `horizon` periods after `history`."""


@dataclass(frozen=True)
class SeasonalArima:
    """Seasonal ARIMA (p,d,q)(P,D,Q,s) model without a constant term."""

    order: tuple[int, int, int] = (1, 0, 1)
    seasonal_order: tuple[int, int, int, int] = (1, 1, 1, 12)

    def __post_init__(self):
        if min(*self.order, *self.seasonal_order) < 0 or self.seasonal_order[3] < 1:
            raise ValueError(
                "Orders must be 0 or more, and a season at least 1 period long"
            )

    @property
    def terms(self) -> tuple[int, int, int, int]:
        return (
            self.order[0],
            self.order[2],
            self.seasonal_order[0],
            self.seasonal_order[2],
        )

    @property
    def differencing(self) -> tuple[int, ...]:
        return (1,) * self.order[1] + self.seasonal_order[3:] * self.seasonal_order[1]

    @property
    def min_periods(self) -> int:
        p, q, seasonal_p, seasonal_q = self.terms
        season_length = self.seasonal_order[3]
        max_lag = max(p + seasonal_p * season_length, q + seasonal_q * season_length)
        return sum(self.differencing) + max(2 * season_length, max_lag + 1)

    def fit(self, history: Column, horizon: int) -> Column:
        """Return a struct of estimates, the `forecast` array and its standard errors (`spread`)."""
        estimates = (
            *arima.coefficient_names(self.terms),
            "error_variance",
            "log_likelihood",
        )
        schema = "".join(f"{name} double, " for name in estimates)
        schema += "at_bound boolean, converged boolean, "
        return solver_udf(
            arima.forecast_batch,
            schema + "forecast array<double>, spread array<double>",
            horizon=horizon,
            terms=self.terms,
            differencing=self.differencing,
            cycle=self.seasonal_order[3],
        )(history)

    def predict(self, start: Column, history: Column, horizon: int) -> Column:
        return self.fit(history, horizon)["forecast"]


@dataclass(frozen=True)
class TrendSeasonalityModel:
    """Continuous piecewise trend model with yearly seasonality.

    Changepoints fall within the first `bend_range` fraction of the history. `bend_scale` and
    `season_scale` are the prior scales for the slope changes and the seasonal terms.
    """

    bends: int = 25
    bend_range: float = 0.8
    bend_scale: float = 0.05
    harmonics: int = 10
    season_scale: float = 10.0

    @property
    def min_periods(self) -> int:
        return 24

    def fit(self, start: Column, history: Column, horizon: int) -> Column:
        """Return a struct of `trend`, `yearly`, `spread` and `predicted` arrays.

        Each array covers both the history and the forecast horizon.
        """
        months = F.sequence(F.lit(0), F.size(history) + horizon - 1)
        days = F.transform(
            months, lambda n: F.unix_date(F.last_day(F.add_months(start, n)))
        )
        schema = ", ".join(
            f"{name} array<double>" for name in (*trend.COMPONENTS, "predicted")
        )
        return solver_udf(trend.components_batch, schema, **asdict(self))(history, days)

    def predict(self, start: Column, history: Column, horizon: int) -> Column:
        return F.slice(
            self.fit(start, history, horizon)["predicted"], -horizon, horizon
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Boosted tree model using three lags, their mean, month, quarter and optionally season."""

    trees: int = 300
    depth: int = 3
    rate: float = 0.05
    with_season: bool = False

    @property
    def min_periods(self) -> int:
        return boosting.LAGS + 1

    def predict(
        self, start: Column, history: Column, horizon: int, held_out: int = 0
    ) -> Column:
        """Forecast recursively, using each prediction as a lag feature for later steps.

        The last `held_out` values are excluded from training and predicted first, using actual
        values as lags.
        """
        params = {"horizon": horizon, "held_out": held_out, **asdict(self)}
        forecast_udf = solver_udf(boosting.forecast_batch, "array<double>", **params)
        return forecast_udf(F.month(start), history)


DEFAULT_BOOSTED_TREES = BoostedTrees(trees=100, with_season=True)
DEFAULT_FORECASTERS: Mapping[str, Forecaster] = {
    "sarima": SeasonalArima(),
    "trend_season": TrendSeasonalityModel(),
    "boosted": DEFAULT_BOOSTED_TREES,
}


def _filter_by_min_periods(
    packed_df: DataFrame, keys: Sequence[str], min_periods: int
) -> DataFrame:
    return repartition_series(packed_df.filter(F.col("n_periods") >= min_periods), keys)


def _expand_forecast_phases(packed_df: DataFrame, holdout: int) -> DataFrame:
    """Expand each series into a 'backtest' and a 'future' row, with training data in `seen`.

    The 'backtest' row excludes the last `holdout` periods; the 'future' row uses the full history.
    """
    train_history = F.slice("history", 1, F.col("n_periods") - holdout)
    phases = [
        record(phase="backtest", seen=train_history),
        record(phase="future", seen=F.col("history")),
    ]
    return packed_df.select("*", explode_structs(phases))


def _explode_predictions(
    df: DataFrame, predictions_col: str, origin: Column
) -> DataFrame:
    """Return one row per prediction with `step`, `period`, `forecast` and, if known, `actual`."""
    index = origin + F.col("step")
    return df.select(
        "*", F.posexplode(predictions_col).alias("step", "forecast")
    ).withColumns(
        {
            "step": F.col("step") + 1,
            "period": F.add_months("start", index),
            "actual": F.get("history", index),
        }
    )


def _interval_bounds(mean: Column, std_error: Column, coverage: float) -> list[Column]:
    margin = NormalDist().inv_cdf(0.5 + coverage / 2) * std_error
    return [(mean - margin).alias("lower_bound"), (mean + margin).alias("upper_bound")]


def forecast(
    packed_df: DataFrame, model: Forecaster, keys: Sequence[str] = (), horizon: int = 3
) -> DataFrame:
    """Fit on each series' full history and return a `forecast` per future `step` and `period`."""
    predictions_df = _filter_by_min_periods(
        packed_df, keys, model.min_periods
    ).withColumn(
        "predictions", model.predict(F.col("start"), F.col("history"), horizon)
    )
    steps_df = _explode_predictions(predictions_df, "predictions", F.col("n_periods"))
    return steps_df.select(*keys, "step", "period", "n_periods", "forecast")


def one_step_backtest(
    packed_df: DataFrame,
    model: BoostedTrees,
    keys: Sequence[str] = (),
    holdout: int = 3,
) -> DataFrame:
    """Fit without the last `holdout` periods, then predict each one step ahead from actual lags."""
    predictions_df = _filter_by_min_periods(
        packed_df, keys, model.min_periods + holdout
    ).withColumn(
        "predictions",
        model.predict(F.col("start"), F.col("history"), holdout, held_out=holdout),
    )
    steps_df = _explode_predictions(
        predictions_df, "predictions", F.col("n_periods") - holdout
    )
    steps_df = steps_df.select(
        *keys, "period", "actual", F.col("forecast").alias("predicted")
    )
    return with_series_errors(steps_df, "actual", "predicted", keys)


def forecast_with_history(
    packed_df: DataFrame,
    model: BoostedTrees,
    keys: Sequence[str] = (),
    horizon: int = 3,
    holdout: int = 3,
    min_periods: int = 15,
) -> DataFrame:
    """Return the historical 'Actual' rows and future 'Forecast' rows for each series.

    The last `holdout` 'Actual' rows include one-step-ahead predictions. Series shorter than
    `min_periods` get `status` 'short' and no predictions. `packed_df` is read twice.
    """
    start = F.col("start")
    history = F.col("history")
    n_periods = F.col("n_periods")
    min_periods = max(min_periods, model.min_periods + holdout)
    predictions = F.concat(
        F.array_repeat(F.lit(None).cast("double"), n_periods - holdout),
        model.predict(start, history, holdout, held_out=holdout),
        model.predict(start, history, horizon),
    )
    dfs_by_status = {
        "ok": _filter_by_min_periods(packed_df, keys, min_periods).withColumn(
            "predictions", predictions
        ),
        "short": packed_df.filter(n_periods < min_periods).withColumn(
            "predictions", F.array()
        ),
    }
    monthly_df = union_with_tag("status", dfs_by_status).select(
        "*",
        F.posexplode(F.arrays_zip("history", "predictions")).alias("index", "month"),
    )
    result_df = monthly_df.select(
        *keys,
        F.add_months(start, F.col("index")).alias("period"),
        F.when(F.col("index") < n_periods, "Actual")
        .otherwise("Forecast")
        .alias("kind"),
        "status",
        F.col("month.history").alias("actual"),
        F.col("month.predictions").alias("predicted"),
    )
    return with_series_errors(result_df, "actual", "predicted", keys)


def arima_forecast(
    packed_df: DataFrame,
    keys: Sequence[str] = (),
    model: SeasonalArima = SeasonalArima(),
    horizon: int = 3,
    coverage: float = 0.95,
) -> DataFrame:
    """Return backtest and future forecasts with prediction intervals.

    The backtest holds out the last `horizon` periods; future forecasts refit on the full history.
    """
    phases_df = _expand_forecast_phases(
        _filter_by_min_periods(packed_df, keys, model.min_periods + horizon), horizon
    )
    fitted_df = phases_df.withColumn("fit", model.fit(F.col("seen"), horizon))
    bounds = _interval_bounds(
        F.col("forecast"), F.element_at("fit.spread", F.col("step")), coverage
    )
    steps_df = _explode_predictions(fitted_df, "fit.forecast", F.size("seen"))
    return steps_df.select(
        *keys, "phase", "step", "period", "actual", "forecast", *bounds
    )


def arima_summary(
    packed_df: DataFrame,
    keys: Sequence[str] = (),
    model: SeasonalArima = SeasonalArima(),
) -> DataFrame:
    """Return the coefficients, error variance, log-likelihood, AIC and BIC for each series.

    Higher-order coefficients are named ar2, seasonal_ma2 and so on. A series fully explained by
    differencing has variance 0 and no likelihood. Each polynomial's partial autocorrelations (its
    coefficient, at order 1) are constrained to [-0.99, 0.99]. `at_bound` flags an estimate that is
    held at this limit, which is common with only a few years of data. `converged` is false if the
    optimizer reached its iteration limit.
    """
    n_obs = F.col("n_periods") - sum(model.differencing)
    n_params = sum(model.terms) + 1
    deviance = -2 * F.col("fit.log_likelihood")
    return (
        _filter_by_min_periods(packed_df, keys, model.min_periods)
        .withColumn("fit", model.fit(F.col("history"), horizon=1))
        .select(
            *keys,
            "n_periods",
            n_obs.alias("n_obs"),
            "fit.*",
            (deviance + 2 * n_params).alias("aic"),
            (deviance + F.log(n_obs) * n_params).alias("bic"),
        )
        .drop("forecast", "spread")
    )


def trend_season_forecast(
    packed_df: DataFrame,
    keys: Sequence[str] = (),
    model: TrendSeasonalityModel = TrendSeasonalityModel(),
    horizon: int = 3,
    coverage: float = 0.8,
) -> DataFrame:
    """Return `trend`, `yearly`, their sum and its interval for all past and forecast periods."""
    index = F.col("index")
    predicted = F.get("fit.predicted", index)
    return (
        _filter_by_min_periods(packed_df, keys, model.min_periods)
        .withColumn("fit", model.fit(F.col("start"), F.col("history"), horizon))
        .select("*", F.posexplode("fit.trend").alias("index", "trend"))
        .select(
            *keys,
            F.add_months("start", index).alias("period"),
            F.get("history", index).alias("actual"),
            "trend",
            F.get("fit.yearly", index).alias("yearly"),
            predicted.alias("predicted"),
            *_interval_bounds(predicted, F.get("fit.spread", index), coverage),
        )
    )


def compare_forecasters(
    packed_df: DataFrame,
    keys: Sequence[str] = (),
    models: Mapping[str, Forecaster] = DEFAULT_FORECASTERS,
    horizon: int = 3,
) -> DataFrame:
    """Return backtest predictions, error metrics and refitted forecasts per series and model.

    All models use the same holdout periods and forecast origin, so their errors are comparable.
    `is_best` marks the lowest RMSE, with ties broken by model name in ascending order.
    """

    def pivot_steps(phase: str, prefix: str) -> list[Column]:
        return [
            F.max(
                F.when(
                    (F.col("phase") == phase) & (F.col("step") == step),
                    F.col("forecast"),
                )
            ).alias(f"{prefix}_{step}")
            for step in range(1, horizon + 1)
        ]

    min_periods = max(model.min_periods for model in models.values()) + horizon
    runs = [
        record(
            model=name,
            predictions=model.predict(F.col("start"), F.col("seen"), horizon),
        )
        for name, model in models.items()
    ]
    predictions_df = _expand_forecast_phases(
        _filter_by_min_periods(packed_df, keys, min_periods), horizon
    )
    predictions_df = predictions_df.withColumn("runs", F.array(*runs)).select(
        "*", F.inline("runs")
    )
    return (
        _explode_predictions(predictions_df, "predictions", F.size("seen"))
        .groupBy(*keys, "model", "n_periods")
        .agg(
            *pivot_steps("backtest", "backtest"),
            *error_aggregates("actual", "forecast"),
            *pivot_steps("future", "forecast"),
        )
        .withColumn("is_best", is_first_in_group(keys, [F.col("rmse"), F.col("model")]))
    )


def growth(period_col: str, value_col: str) -> Column:
    """Return an aggregate expression for the last period's value minus the first period's."""
    return F.max_by(value_col, period_col) - F.min_by(value_col, period_col)


def forecast_growth(
    forecasts_df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Return each series' `first_period`, `last_period` and the `growth` between them."""
    return forecasts_df.groupBy(*keys).agg(
        F.min(period_col).alias("first_period"),
        F.max(period_col).alias("last_period"),
        growth(period_col, value_col).alias("growth"),
    )
