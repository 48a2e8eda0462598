"""Labelling, encoding, splitting and scaling staff records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import get_columns_by_category, map_values
from tallycast.operators import models
from tallycast.operators.features import (
    Encoding,
    Features,
    Scaling,
    to_long_features,
    one_hot_encode_long,
)
from tallycast.operators.models import FOREST_DEPTH, FittedModel
from tallycast.operators.reshaping import MAX_COLUMNS
from tallycast.operators.splits import Split, train_test_split
from tallycast.runtime import run_concurrently
from tallycast.sources.tables import read_table

ID = "employee_number"
LABELS = {"Yes": 1, "No": 0}

# The label, the employee ID and the constant columns.
NON_FEATURE_COLUMNS = ("attrition", ID, "over18", "standard_hours", "employee_count")


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff records, one row per employee."""
    return read_table(spark, data_dir, "employee_records")


def label() -> Column:
    """Map attrition 'Yes' to 1 and 'No' to 0. Other spellings are invalid and map to null."""
    return map_values(F.col("attrition"), LABELS)


def get_labelled_staff(staff: DataFrame) -> DataFrame:
    """Filter to employees with a valid attrition value and add the `label` column."""
    return staff.filter(F.col("attrition").isin(*LABELS)).withColumn("label", label())


def stratified_split(staff: DataFrame) -> Split:
    """Return the stratified 80/20 split of labelled staff shared by all attrition jobs."""
    return train_test_split(get_labelled_staff(staff), ID, stratify="attrition")


@dataclass(frozen=True)
class AttritionExperiment:
    """Labelled staff with a stratified 80/20 split and scaling fitted on the training set."""

    rows: DataFrame
    unscaled: Features
    features: Features
    split: Split

    @classmethod
    def prepare(
        cls, staff: DataFrame, max_levels: int = MAX_COLUMNS
    ) -> "AttritionExperiment":
        encoding, split = run_concurrently(
            staff.sparkSession,
            lambda: Encoding.fit(
                staff, exclude=NON_FEATURE_COLUMNS, max_levels=max_levels
            ),
            lambda: stratified_split(staff),
        )
        labelled_staff = get_labelled_staff(staff).withColumn("is_test", split.is_test)
        features = encoding.features()
        scaling = Scaling.fit(labelled_staff.filter(~F.col("is_test")), features)
        return cls(labelled_staff, features, scaling.apply(features), split)

    def training_rows(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    def fit_logistic(self) -> FittedModel:
        return models.fit_logistic(self.training_rows(), self.features, "label")

    def fit_forest(self, max_depth: int = FOREST_DEPTH) -> FittedModel:
        training_data = self.training_rows()
        return models.fit_forest_classifier(
            training_data, self.features, "label", ID, maxDepth=max_depth
        )

    def fit_boosting(self) -> FittedModel:
        return models.fit_boosted_classifier(
            self.training_rows(), self.features, "label", ID
        )

    def scores(self, model: FittedModel) -> DataFrame:
        predicted = (F.col("probability") > 0.5).cast("int").alias("predicted")
        scored = model.score(self.rows, self.features, "probability")
        return scored.select(ID, "label", "is_test", "probability", predicted)


def attrition_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed, encoded features (raw and standardized), one row per employee and feature."""
    staff = read_staff(spark, data_dir)
    categorical_columns = get_columns_by_category(
        staff, "text", exclude=NON_FEATURE_COLUMNS
    )
    numeric_features = Encoding.fit(
        staff, exclude=[*NON_FEATURE_COLUMNS, *categorical_columns]
    ).features()
    scaling = Scaling.fit(staff, numeric_features)
    staff = staff.withColumn("label", label())
    passthrough_columns = [ID, "label"]
    indicator = F.col("indicator").cast("double")
    proportion = F.col("n_ones") / scaling.n_rows
    one_hot_features = one_hot_encode_long(
        staff, categorical_columns, passthrough_columns
    ).select(
        *passthrough_columns,
        "feature",
        indicator.alias("raw_value"),
        ((indicator - proportion) / F.sqrt(proportion * (1 - proportion))).alias(
            "scaled_value"
        ),
    )
    long_features = to_long_features(
        staff,
        passthrough_columns,
        raw_value=numeric_features,
        scaled_value=scaling.apply(numeric_features),
    )
    long_features = long_features.unionByName(one_hot_features)
    return long_features.select(ID, "feature", "raw_value", "scaled_value", "label")


def attrition_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 20% of labelled staff held out for testing, preserving class proportions."""
    staff = read_staff(spark, data_dir)
    split = stratified_split(staff)
    sizes_by_column = {
        "n_class": split.class_sizes,
        "n_class_test": split.class_test_sizes,
    }
    return get_labelled_staff(staff).select(
        ID,
        "attrition",
        split.is_test.alias("is_test"),
        *(
            map_values(F.col("attrition"), sizes).cast("bigint").alias(name)
            for name, sizes in sizes_by_column.items()
        ),
    )


def attrition_train_fitted_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric features using training set statistics to avoid data leakage."""
    staff = read_staff(spark, data_dir)
    encoding, split = run_concurrently(
        spark,
        lambda: Encoding.fit(
            staff,
            exclude=[*NON_FEATURE_COLUMNS, *get_columns_by_category(staff, "text")],
        ),
        lambda: stratified_split(staff),
    )
    labelled_staff = get_labelled_staff(staff).withColumn("is_test", split.is_test)
    numeric_features = encoding.numbers()
    scaled_features = Scaling.fit(
        labelled_staff.filter(~F.col("is_test")), numeric_features
    ).apply(numeric_features)
    return labelled_staff.withColumns(scaled_features).select(
        ID, "attrition", "is_test", *scaled_features
    )


def attrition_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weight per labelled employee so that both classes have equal total weight."""
    labelled_staff = get_labelled_staff(read_staff(spark, data_dir))
    weight = models.balanced_weight(
        F.col("label"), models.class_sizes(labelled_staff, F.col("label"))
    )
    return labelled_staff.select(ID, "label", weight.alias("weight"))
