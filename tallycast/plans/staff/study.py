"""End-to-end attrition study: profile and explore staff records, then compare three classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators import metrics, profiling
from tallycast.operators.cleaning import with_unique_id
from tallycast.operators.features import to_wide_features
from tallycast.operators.models import FOREST_DEPTH
from tallycast.operators.reshaping import union_with_tag
from tallycast.plans.staff import exploration
from tallycast.plans.staff.classifiers import coefficient_ranking
from tallycast.plans.staff.records import ID, AttritionExperiment
from tallycast.runtime import materialize, run_concurrently, create_local_df
from tallycast.sources.csv import read_csv_as_table
from tallycast.sources.store import TableStore, Update, open_store
from tallycast.sources.tables import read_table

MODEL_KEY = ("model",)


def _publish_exploration(update: Update, staff: DataFrame) -> None:
    update.replace_all(
        first_rows=staff.orderBy(ID).limit(10),
        shape=profiling.shape(staff, ID),
        missing_values=profiling.profile_columns(staff),
        numeric_summary=exploration.numeric_summary(staff),
        class_balance=exploration.count_by_category(staff, ["attrition"]),
        attrition_rates=exploration.attrition_rates(staff),
        income_and_tenure=exploration.summarize_measures_by_label(staff),
        income_boxes=exploration.compute_income_box_stats(staff),
    )


def publish_encoding(update: Update, experiment: AttritionExperiment) -> None:
    """Write `encoded_shape` and the `encoded_rows` and `scaled_rows` previews for labelled rows."""
    preview_rows = experiment.rows.orderBy(ID).limit(5)
    passthrough_columns = [ID, "label"]
    shape = sum(experiment.split.class_sizes.values()), len(experiment.features)
    update.replace_all(
        encoded_shape=create_local_df(
            update.spark, [shape], "n_rows bigint, n_features int"
        ),
        encoded_rows=to_wide_features(
            preview_rows, passthrough_columns, experiment.unscaled
        ),
        scaled_rows=to_wide_features(
            preview_rows, passthrough_columns, experiment.features
        ),
    )


def _publish_models(update: Update, staff: DataFrame, max_depth: int) -> None:
    experiment = AttritionExperiment.prepare(staff)
    trainers = {
        "logistic": experiment.fit_logistic,
        "forest": partial(experiment.fit_forest, max_depth),
        "boosting": experiment.fit_boosting,
    }
    write_preview = partial(publish_encoding, update, experiment)
    models = dict(
        zip(trainers, run_concurrently(update.spark, *trainers.values(), write_preview))
    )
    scores = {
        name: experiment.scores(model).filter("is_test")
        for name, model in models.items()
    }
    test_scores = update.replace(
        "held_out_scores", union_with_tag("model", scores).drop("is_test")
    )

    def publish_comparison() -> None:
        summary = metrics.binary_metrics(test_scores, "label", "probability", MODEL_KEY)
        sizes = experiment.split.size_columns()
        update.replace(
            "model_comparison", summary.select(*MODEL_KEY, *sizes, *summary.columns[1:])
        )

    coefficients = coefficient_ranking(update.spark, models["logistic"])
    confusion_counts = metrics.confusion_counts(
        test_scores, "label", "probability", MODEL_KEY
    )
    run_concurrently(
        update.spark,
        publish_comparison,
        lambda: update.replace_all(
            class_reports=metrics.classification_report(confusion_counts, MODEL_KEY),
            confusion_matrices=metrics.confusion_matrix(confusion_counts, MODEL_KEY),
            roc_curves=metrics.roc_curve(
                test_scores, "label", "probability", MODEL_KEY
            ),
            top_coefficients=coefficients.filter("is_top_ten"),
        ),
    )


def run_study(
    staff: DataFrame, store: TableStore, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Publish the study's tables and return each model's test-set counts, metrics and ROC AUC.

    `employee_number` must be unique. If the column is absent, every row counts as an employee,
    including duplicates. Additional numeric and string columns become features. `max_depth` limits
    the depth of the random forest and must not exceed 30.
    """
    if ID not in staff.columns:
        staff = materialize(with_unique_id(staff, ID))
    with store.update() as update:
        run_concurrently(
            staff.sparkSession,
            lambda: _publish_models(update, staff, max_depth),
            lambda: _publish_exploration(update, staff),
        )
    return store.read("model_comparison")


def attrition_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Run the attrition study on the stored records, comparing logistic, forest and boosting."""
    staff = read_table(spark, data_dir, "employee_records", as_stored=True)
    return run_study(staff, open_store(spark, output, "attrition-study"), max_depth)


def attrition_study_from_csv(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    max_depth: int = FOREST_DEPTH,
    **csv_options: object,
) -> DataFrame:
    """Run the attrition study on CSV files that share a header.

    If the files have an employee number column, exact duplicates are dropped and records with a
    null employee number are quarantined in `unidentified_records`.
    """
    staff, malformed = read_csv_as_table(spark, path, "employee_records", **csv_options)
    null_id_records = staff.limit(0)
    if ID in staff.columns:
        null_id_records = staff.filter(F.col(ID).isNull())
        staff = materialize(staff.filter(F.col(ID).isNotNull()).distinct())
    store = open_store(spark, output, "attrition-study")
    store.publish(malformed_records=malformed, unidentified_records=null_id_records)
    return run_study(staff, store, max_depth)
