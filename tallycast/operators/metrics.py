"""Model-agnostic evaluation metrics for any DataFrame of actual and predicted values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.columns import nan_to_null, record, explode_structs
from tallycast.functions.numbers import safe_divide, total
from tallycast.operators.ordering import with_running_totals


def _drop_incomplete_rows(df: DataFrame, *columns: str) -> DataFrame:
    for name in columns:
        df = df.filter(nan_to_null(df, name).isNotNull())
    return df


def _residual(actual_col: str, predicted_col: str) -> Column:
    return F.col(actual_col).cast("double") - F.col(predicted_col).cast("double")


def regression_metrics(
    df: DataFrame, actual_col: str, predicted_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_pairs`, `mae`, `rmse` and `r2` (1 - SSE/SST; null if the actuals are constant)."""
    error = _residual(actual_col, predicted_col)
    mse = F.avg(error * error)
    has_variance = F.min(actual_col) < F.max(actual_col)
    return (
        _drop_incomplete_rows(df, actual_col, predicted_col)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            F.when(has_variance, 1 - safe_divide(mse, F.var_pop(actual_col))).alias(
                "r2"
            ),
        )
    )


def error_aggregates(actual_col: str, predicted_col: str) -> list[Column]:
    """Return aggregates for `mae`, `rmse` and `mape` (in percent, excluding zero actuals)."""
    error = _residual(actual_col, predicted_col)
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg(F.abs(safe_divide(error, F.col(actual_col))))).alias("mape"),
    ]


def forecast_errors(
    df: DataFrame, actual_col: str, predicted_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `error_aggregates` per group, with counts of periods and zero actuals.

    Zero actuals are excluded from `mape`.
    """
    return (
        _drop_incomplete_rows(df, actual_col, predicted_col)
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_periods"),
            *error_aggregates(actual_col, predicted_col),
            F.count_if(F.col(actual_col) == 0).cast("int").alias("n_zero_actuals"),
        )
    )


def with_series_errors(
    df: DataFrame, actual_col: str, predicted_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add the series-level `mae` and `rmse` to every row."""
    error = _residual(actual_col, predicted_col)
    series_window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "mae": F.avg(F.abs(error)).over(series_window),
            "rmse": F.sqrt(F.avg(error * error).over(series_window)),
        }
    )


def _to_scored_labels(
    df: DataFrame, label_col: str, score_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return each complete row's `score` with `positives` (label 1) and `negatives` indicators."""
    is_positive = (F.col(label_col) == 1).cast("int")
    return _drop_incomplete_rows(df, label_col, score_col).select(
        *keys,
        F.col(score_col).alias("score"),
        is_positive.alias("positives"),
        (1 - is_positive).alias("negatives"),
    )


def _confusion_aggregates(threshold: float) -> list[Column]:
    """Return aggregates over scored labels for the four confusion matrix counts."""
    predicted_positive = F.col("score") > threshold
    return [
        total(F.when(predicted_positive, F.col("positives"))).alias("tp"),
        total(F.when(predicted_positive, F.col("negatives"))).alias("fp"),
        total(F.when(~predicted_positive, F.col("positives"))).alias("fn"),
        total(F.when(~predicted_positive, F.col("negatives"))).alias("tn"),
    ]


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": safe_divide(tp, tp + fp, otherwise=0),
        "recall": safe_divide(tp, tp + fn, otherwise=0),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn, otherwise=0),
    }


def confusion_counts(
    df: DataFrame,
    label_col: str,
    score_col: str,
    keys: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute `tp`, `fp`, `fn` and `tn` for a 0/1 label, predicting 1 when score > `threshold`."""
    return (
        _to_scored_labels(df, label_col, score_col, keys)
        .groupBy(*keys)
        .agg(*_confusion_aggregates(threshold))
    )


def confusion_matrix(
    counts_df: DataFrame,
    keys: Sequence[str] = (),
    pos_label: str = "Yes",
    neg_label: str = "No",
) -> DataFrame:
    """Unpivot `confusion_counts` into four rows of `actual`, `predicted` and `n_rows`.

    Zero counts are included.
    """
    cells = {
        "tp": (pos_label, pos_label),
        "fn": (pos_label, neg_label),
        "fp": (neg_label, pos_label),
        "tn": (neg_label, neg_label),
    }
    return counts_df.select(
        *keys,
        explode_structs(
            record(actual=a, predicted=p, n_rows=F.col(n))
            for n, (a, p) in cells.items()
        ),
    )


def classification_report(
    counts_df: DataFrame,
    keys: Sequence[str] = (),
    pos_label: str = "Yes",
    neg_label: str = "No",
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from `confusion_counts`, along with
    'macro' and 'weighted' averages and accuracy. Undefined per-class metrics are 0."""
    pos_metrics = _class_metrics("tp", "fp", "fn")
    neg_metrics = _class_metrics("tn", "fn", "fp")
    n_pos = F.col("tp") + F.col("fn")
    n_neg = F.col("tn") + F.col("fp")
    n_total = n_pos + n_neg
    macro = {name: (pos_metrics[name] + neg_metrics[name]) / 2 for name in pos_metrics}
    weighted = {
        name: safe_divide(
            pos_metrics[name] * n_pos + neg_metrics[name] * n_neg, n_total
        )
        for name in pos_metrics
    }
    entries = [
        record(entry=pos_label, **pos_metrics, support=n_pos),
        record(entry=neg_label, **neg_metrics, support=n_neg),
        record(entry="macro", **macro, support=n_total),
        record(entry="weighted", **weighted, support=n_total),
    ]
    accuracy = safe_divide(F.col("tp") + F.col("tn"), n_total)
    return counts_df.select(*keys, explode_structs(entries), accuracy.alias("accuracy"))


def _cumulative_counts_by_score(
    df: DataFrame, label_col: str, score_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return class counts per distinct score, with running totals in descending score order.

    `hits` and `alarms` are the true and false positives at or above each score.
    """
    counts = _to_scored_labels(df, label_col, score_col, keys).groupBy(*keys, "score")
    counts = counts.agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )
    sum_exprs = {
        "point": F.lit(1),
        "hits": F.col("positives"),
        "alarms": F.col("negatives"),
    }
    return with_running_totals(counts, keys, [F.desc("score")], **sum_exprs)


def roc_curve(
    df: DataFrame, label_col: str, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC `point` per distinct score, with TP/FP counts and rates at or above it."""
    return _cumulative_counts_by_score(df, label_col, score_col, keys).select(
        *keys,
        "point",
        F.col("score").alias("threshold"),
        F.col("hits").alias("tp"),
        F.col("alarms").alias("fp"),
        safe_divide(F.col("hits"), F.col("hits_total")).alias("tpr"),
        safe_divide(F.col("alarms"), F.col("alarms_total")).alias("fpr"),
    )


def binary_metrics(
    df: DataFrame,
    label_col: str,
    score_col: str,
    keys: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute confusion counts, positive-class precision, recall and F1, and `roc_auc`.

    The AUC is exact, gives tied scores half credit, and is null if either class is absent.
    """
    concordant_pairs = F.col("negatives") * (F.col("hits") - F.col("positives") / 2)
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    summary = _cumulative_counts_by_score(df, label_col, score_col, keys).groupBy(*keys)
    summary = summary.agg(
        *_confusion_aggregates(threshold),
        safe_divide(F.sum(concordant_pairs), total_pairs).alias("roc_auc"),
    )
    metrics = _class_metrics("tp", "fp", "fn")
    return summary.withColumns(metrics).select(
        *keys, "tp", "fp", "fn", "tn", *metrics, "roc_auc"
    )
