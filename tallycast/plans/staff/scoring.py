"""Train and evaluate a logistic model on staff CSV files of any schema, with or without IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import deduplicate_column_names, named
from tallycast.operators import metrics
from tallycast.operators.models import LinearModel
from tallycast.operators.reshaping import MAX_COLUMNS
from tallycast.plans.staff.classifiers import coefficient_ranking
from tallycast.plans.staff.records import ID, NON_FEATURE_COLUMNS, AttritionExperiment
from tallycast.plans.staff.study import MODEL_KEY, publish_encoding
from tallycast.runtime import materialize, run_concurrently
from tallycast.sources import uploads
from tallycast.sources.csv import read_records
from tallycast.sources.store import TableStore, open_store

LABEL_HEADER = "Attrition"
IGNORED_HEADERS = ("EmployeeNumber", "Over18", "StandardHours", "EmployeeCount")


def _to_staff_records(df: DataFrame, id_columns: list[str]) -> DataFrame:
    """Return staff records keyed by file and record number, so duplicate rows stay distinct."""
    excluded = {*id_columns, LABEL_HEADER, *IGNORED_HEADERS}
    headers = [name for name in df.columns if name not in excluded]
    names = deduplicate_column_names(
        headers, taken=[*NON_FEATURE_COLUMNS, "label", "is_test"]
    )
    label_col = named(LABEL_HEADER) if LABEL_HEADER in df.columns else F.lit(None)
    staff = df.select(
        F.struct(*id_columns), label_col.cast("string"), *map(named, headers)
    )
    return materialize(staff.toDF(ID, "attrition", *names))


def score_staff(
    records: DataFrame, file_key: str, store: TableStore, max_levels: int = MAX_COLUMNS
) -> DataFrame:
    """Fit a class-balanced logistic model on 80% of the labelled records and score all records.

    Each well-formed record counts as one employee. Writes the encoded table previews, `scores`,
    `top_coefficients` and the test-set `class_report`, `confusion_matrix` and `held_out_metrics`.
    No records are scored unless the training set contains both classes.
    """
    staff = _to_staff_records(
        uploads.apply_inferred_schema(records, file_key), [file_key, "record_number"]
    )
    experiment = AttritionExperiment.prepare(staff, max_levels)
    with store.update() as update:
        model, _ = run_concurrently(
            store.spark,
            experiment.fit_logistic,
            lambda: publish_encoding(update, experiment),
        )
        scores = experiment.scores(model).filter(F.lit(isinstance(model, LinearModel)))
        scores = update.replace("scores", scores.select(f"{ID}.*", "*").drop(ID))
        test_scores = scores.filter("is_test").withColumn("model", F.lit("logistic"))
        confusion_counts = metrics.confusion_counts(
            test_scores, "label", "probability", MODEL_KEY
        )
        update.replace_all(
            class_report=metrics.classification_report(confusion_counts, MODEL_KEY),
            confusion_matrix=metrics.confusion_matrix(confusion_counts, MODEL_KEY),
            held_out_metrics=metrics.binary_metrics(
                test_scores, "label", "probability", MODEL_KEY
            ),
            top_coefficients=coefficient_ranking(store.spark, model).filter(
                "is_top_ten"
            ),
        )
    return scores


def staff_upload_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_levels: int = MAX_COLUMNS,
) -> DataFrame:
    """Fit and evaluate the attrition model on the staff files stored in the uploads table."""
    records = uploads.read_stored_records(spark, data_dir, "employees")
    return score_staff(
        records, "upload_id", open_store(spark, output, "staff-scores"), max_levels
    )


def staff_scoring_from_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_levels: int = MAX_COLUMNS,
) -> DataFrame:
    """Fit and evaluate the attrition model on a folder of CSV files whose headers may differ."""
    records = read_records(spark, folder)
    return score_staff(
        records, "file_path", open_store(spark, output, "staff-scores"), max_levels
    )
