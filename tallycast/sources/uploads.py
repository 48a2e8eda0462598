"""Parse and validate CSV records against their own file's header, tracking each record's outcome.

Records come from `csv.read_records` for files in a directory, and from `split_records` for uploads
stored in a binary column, which Spark's CSV reader does not support.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import deduplicate_column_names, named
from tallycast.functions.dates import parse_date
from tallycast.operators.ordering import with_running_totals
from tallycast.operators.reshaping import collect_pivot_values, melt
from tallycast.runtime import materialize, get_parallelism
from tallycast.sources.csv import LATIN_1, column_name
from tallycast.sources.tables import read_table

# Lenient RFC 4180 parsing: a quote is special only at the start of a field, and a lone CR is data.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_CHUNK_SIZE = 500

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?=\.?[0-9])[0-9]*+(\.[0-9]*+)?([eE][+-]?[0-9]++)?\z"
_AMOUNT_PATTERN = r"\A[+-]?(?=\.?[0-9])[0-9]*+(\.[0-9]{0,4}+0*+)?\z"


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def _parse_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.cast("double"))


def _parse_amount(text: Column) -> Column:
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(14,4)"))


def _parse_rounded_amount(text: Column) -> Column:
    return _parse_double(F.trim(text)).try_cast("decimal(14,4)")


def _empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


_PARSERS = {
    "bigint": _parse_integer,
    "double": _parse_double,
    "decimal(38,0)": lambda text: text.try_cast("decimal(38,0)"),
    "decimal(14,4)": _parse_amount,
    "rounded": _parse_rounded_amount,
    "date": parse_date,
    "string": _empty_to_null,
}
_REJECTED_OUTCOMES = ("malformed", "undated")
_INFERRED_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "decimal": "double",
    "text": "string",
}

# Retail export headers and their declared types. Files may omit some of these columns.
RETAIL_SCHEMA = {
    "Row ID": "bigint",
    "Order ID": "string",
    "Order Date": "date",
    "Ship Date": "date",
    "Region": "string",
    "Category": "string",
    "Sub-Category": "string",
    "Product Name": "string",
    "Sales": "decimal(14,4)",
    "Profit": "decimal(14,4)",
}
RETAIL_COLUMNS = [column_name(header) for header in RETAIL_SCHEMA]


class RawRetail(NamedTuple):
    """Raw retail lines, records with the wrong field count, and amounts that failed to parse."""

    rows: DataFrame
    malformed: DataFrame
    unreadable_amounts: DataFrame


def decode_upload(is_latin_1: Column) -> Column:
    """Decode `file_bytes` as Latin-1 where `is_latin_1` is true, and as UTF-8 otherwise."""
    utf_8 = F.make_valid_utf8(F.col("file_bytes").cast("string"))
    return F.when(is_latin_1, F.decode("file_bytes", LATIN_1)).otherwise(utf_8)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.transform(fields, _unquote)


def split_records(uploads: DataFrame, text: Column, keep: Sequence[str]) -> DataFrame:
    """Explode uploads into one row per CSV record.

    The output has the `keep` columns, `record_number`, `record`, `fields` and the file's `header`.
    Blank lines are skipped. Every upload, even an empty one, has a record 0 for its header line.
    Only record splitting has to run per file. Records are then repartitioned in chunks, so that
    the more expensive field parsing for a large file is distributed across all tasks.
    """
    files = uploads.select(
        *keep, F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records")
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("records"), F.lit(1)), F.lit(_CHUNK_SIZE)
    )
    files = files.select(
        *keep,
        _split_fields(F.get("records", 0)).alias("header"),
        F.transform(
            chunk_starts, lambda start: F.slice("records", start, _CHUNK_SIZE)
        ).alias("chunks"),
    )
    return (
        files.select(
            *keep, "header", F.posexplode_outer("chunks").alias("chunk", "records")
        )
        .repartition(get_parallelism(uploads.sparkSession))
        .select(
            *keep,
            "header",
            "chunk",
            F.posexplode_outer("records").alias("place", "record"),
        )
        .select(
            *keep,
            (F.col("chunk") * _CHUNK_SIZE + F.zeroifnull("place")).alias(
                "record_number"
            ),
            "record",
            _split_fields(F.col("record")).alias("fields"),
            "header",
        )
    )


def read_stored_records(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the records of a dataset's stored uploads. Retail files are Latin-1, others UTF-8."""
    uploads = read_table(spark, data_dir, "csv_uploads").filter(
        F.col("dataset") == dataset
    )
    return split_records(
        uploads, decode_upload(F.lit(dataset == "retail")), ["upload_id", "file_name"]
    )


def _get_field(header: str) -> Column:
    return F.get("fields", F.array_position("header", header).cast("int") - 1)


def _is_malformed() -> Column:
    return F.size("fields") != F.size("header")


def cast_records(
    records: DataFrame,
    schema: Mapping[str, str],
    keep: Sequence[str],
    output_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Select the `keep` columns and one typed column per `schema` entry (header to type).

    Column names default to the headers in snake case. Missing columns, empty fields and values
    that fail to parse become null.
    """
    headers = dict(zip(output_cols or map(column_name, schema), schema))
    raw_df = records.select(
        *keep, *(_get_field(header).alias(name) for name, header in headers.items())
    )
    typed_cols = (
        _PARSERS[schema[header]](named(name)).alias(name)
        for name, header in headers.items()
    )
    return raw_df.select(*keep, *typed_cols)


def parse_retail_records(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Cast retail export records to their declared types and add a validation `outcome`.

    The outcome is 'header', 'malformed' (field count differs from the header's), 'undated' (missing
    or invalid order date) or 'accepted'. Only rejected records keep their raw `record` text.
    """
    outcome = (
        F.when(F.col("record_number") == 0, "header")
        .when(F.col("is_malformed"), "malformed")
        .when(F.col("order_date").isNull(), "undated")
        .otherwise("accepted")
    )
    passthrough_cols = [*keep, "record_number", "record", "is_malformed"]
    records = records.withColumn("is_malformed", _is_malformed())
    records = cast_records(records, RETAIL_SCHEMA, passthrough_cols)
    rejected_text = F.when(outcome.isin(*_REJECTED_OUTCOMES), F.col("record"))
    return records.withColumns({"outcome": outcome, "record": rejected_text}).drop(
        "is_malformed"
    )


def get_accepted_lines(records: DataFrame) -> DataFrame:
    """Return the deduplicated accepted lines from the output of `parse_retail_records`."""
    return (
        records.filter(F.col("outcome") == "accepted")
        .select(*RETAIL_COLUMNS)
        .distinct()
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the location, text and `reason` of each record rejected by `parse_retail_records`.

    Rejected records are sparse, so they are rebalanced to avoid writing a small file per task.
    """
    rejected = records.filter(F.col("outcome").isin(*_REJECTED_OUTCOMES))
    return (
        rejected.drop(*RETAIL_COLUMNS)
        .withColumnRenamed("outcome", "reason")
        .hint("rebalance")
    )


def infer_columns(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Infer a type and count files, records and values for each file group and CSV column.

    The type is the narrowest of 'empty', 'integer', 'decimal' and 'text' that fits every value.
    Records whose field count differs from their header's are ignored.
    """
    is_header = F.col("record_number") == 0
    names = F.when(~_is_malformed(), F.array_distinct("header"))
    field = F.element_at(
        "fields", F.array_position("header", F.col("column_name")).cast("int")
    )
    cells = records.withColumn("column_name", F.explode(names))
    cells = cells.withColumn("value", F.when(~is_header, _empty_to_null(field)))
    value = F.col("value")
    type_rank = (
        F.when(value.isNull(), 0)
        .when(value.rlike(_INTEGER_PATTERN), 1)
        .when(value.rlike(_NUMBER_PATTERN), 2)
    )
    type_names = F.lit(list(_INFERRED_TYPES))
    return cells.groupBy(*group_cols, "column_name").agg(
        F.count_if(is_header).alias("n_files"),
        F.count_if(~is_header).alias("n_records"),
        F.count(value).alias("n_values"),
        type_names[F.max(type_rank.otherwise(3))].alias("inferred_type"),
    )


def _infer_types(records: DataFrame) -> dict[str, str]:
    return dict(
        collect_pivot_values(
            infer_columns(records).select("column_name", "inferred_type")
        )
    )


def apply_inferred_schema(records: DataFrame, file_key: str) -> DataFrame:
    """Cast well-formed records to inferred numeric or string types, dropping empty columns.

    The first columns are `file_key` and `record_number`, a one-based index of each file's
    well-formed records.
    """
    valid_df = materialize(records.filter(~_is_malformed()).drop("record"))
    sql_types = {"integer": "decimal(38,0)", "decimal": "double", "text": "string"}
    schema = {
        name: sql_types[dtype]
        for name, dtype in _infer_types(valid_df).items()
        if dtype in sql_types
    }
    id_cols = [file_key, "record_number"]
    output_cols = deduplicate_column_names(
        schema, taken=[*id_cols, "_count", "_count_total"]
    )
    typed_df = cast_records(
        valid_df.filter("record_number > 0"), schema, id_cols, output_cols
    )
    numbered_df = with_running_totals(
        typed_df, [file_key], [F.col("record_number")], _count=F.lit(1)
    )
    return numbered_df.select(
        file_key, F.col("_count").alias("record_number"), *map(named, output_cols)
    )


def parse_raw_retail(records: DataFrame) -> RawRetail:
    """Parse retail exports into raw lines with all files' columns, leaving dates as strings."""
    inferred_types = {
        header: _INFERRED_TYPES[dtype]
        for header, dtype in _infer_types(records).items()
    }
    type_overrides = {"date": "string", "decimal(14,4)": "rounded"}
    schema = {
        h: type_overrides.get(dtype, dtype)
        for h, dtype in RETAIL_SCHEMA.items()
        if h in inferred_types
    }
    schema |= {
        header: dtype
        for header, dtype in inferred_types.items()
        if header not in schema
    }
    valid_df = records.filter(~_is_malformed() & (F.col("record_number") > 0))

    id_cols = ["file_name", "record_number"]
    amounts = cast_records(valid_df, {"Sales": "string", "Profit": "string"}, id_cols)
    amounts = melt(
        amounts, ["sales_amount", "profit"], "string", id_cols, ("column_name", "text")
    )
    text = F.col("text")
    return RawRetail(
        rows=materialize(cast_records(valid_df, schema, keep=[])),
        malformed=records.filter(_is_malformed()).select("file_name", "record"),
        unreadable_amounts=amounts.filter(
            text.isNotNull() & _parse_rounded_amount(text).isNull()
        ),
    )
