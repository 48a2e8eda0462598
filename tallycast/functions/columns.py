"""Helpers for selecting columns by name and type category."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, as in `Units (m.)`."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Suffix duplicate names. Spark ignores case, so `a_yes` after `a_YES` becomes `a_yes (2)`."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def get_type_category(data_type: DataType) -> str:
    """Classify a Spark data type as 'numeric', 'text' or 'other'."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "text" if isinstance(data_type, StringType) else "other"


def get_columns_by_category(
    df: DataFrame, category: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the 'numeric', 'text' or 'other' columns, in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if get_type_category(f.dataType) == category and f.name not in excluded
    ]


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(named(name)), named(name))
    return named(name)


def map_values(column: Column, mapping: Mapping[Any, Any]) -> Column:
    """Replace values using `mapping`; unmapped values become null."""
    matches = (F.when(column == old, F.lit(new)) for old, new in mapping.items())
    return F.coalesce(*matches, F.lit(None))


def record(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct, with the struct's fields as columns."""
    return F.inline(F.array(*structs))
