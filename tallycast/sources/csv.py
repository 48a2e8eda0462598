"""CSV ingestion with Spark's built-in reader, which streams files and so supports any file size."""

import csv
import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallycast.functions.columns import named
from tallycast.operators.reshaping import union_by_name
from tallycast.runtime import materialize
from tallycast.sources.tables import SCHEMAS

LATIN_1 = "ISO-8859-1"
CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"

# Overrides for headers whose column name is not simply the header in snake case.
RENAMED_HEADERS = {"Region": "sales_region", "Sales": "sales_amount"}


class ParsedFiles(NamedTuple):
    """Typed rows, plus the `file_name` and raw text of each `record` with the wrong field count."""

    rows: DataFrame
    malformed: DataFrame


def column_name(header: str) -> str:
    """'Order Date', 'Sub-Category' and 'JobRole' as order_date, sub_category and job_role."""
    words = re.findall(r"[^\W_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", header))
    return RENAMED_HEADERS.get(header, "_".join(words).lower())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files with a header. Quoted fields may contain commas, newlines and doubled quotes.

    If `schema` is None, it is inferred in an extra pass. A mismatched header raises an error.
    `options`, such as `encoding`, are passed to Spark's reader. If no field contains a newline,
    set `multiLine=False` so that large files can be split across tasks.
    """
    defaults = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
    }
    return spark.read.csv(
        str(path), schema, inferSchema=schema is None, **defaults | options
    )


def read_csv_as_table(
    spark: SparkSession, path: str, table: str, **options: object
) -> ParsedFiles:
    """Parse CSV files once and conform them to an input table's column names and types.

    Non-numeric values in numeric columns become null, but a bigint column with fractional values
    is kept as double. Columns outside the table's schema keep their inferred types.
    """
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[table])
    }
    inferred_schema = read_csv(spark, path, **options).schema

    def cast_field(field: StructField) -> Column:
        name = column_name(field.name)
        target_type = declared_types.get(name, field.dataType)
        has_fractions = (target_type, field.dataType) == (LongType(), DoubleType())
        return (
            named(field.name)
            .try_cast(field.dataType if has_fractions else target_type)
            .alias(name)
        )

    # With an all-string schema, Spark marks a record as corrupt only if its field count is wrong.
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*inferred_schema.names, "_record"]
        ]
    )
    records = read_csv(
        spark, path, string_schema, columnNameOfCorruptRecord="_record", **options
    )
    records = materialize(records.withColumn("_file", F.col("_metadata.file_name")))
    is_valid = F.col("_record").isNull()
    return ParsedFiles(
        rows=records.filter(is_valid).select(*map(cast_field, inferred_schema)),
        malformed=records.filter(~is_valid)
        .select("_file", "_record")
        .toDF("file_name", "record"),
    )


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    # Split on LF to support mixed LF and CRLF line endings and preserve quoted line breaks.
    return spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=CSV_GLOB, lineSep="\n"
    )


def _with_record_number(df: DataFrame) -> DataFrame:
    """Add a zero-based `record_number` from `position`, which is contiguous within each file."""
    file_offsets = df.groupBy("file_path").agg(
        F.min("position").alias("first_position")
    )
    # Safe to broadcast: one row per file, no larger than the listing Spark holds to plan the scan.
    return df.join(F.broadcast(file_offsets), "file_path").withColumn(
        "record_number", F.col("position") - F.col("first_position")
    )


def _group_files_by_header(
    spark: SparkSession, input_dir: str, encoding: str
) -> dict[tuple, list[str]]:
    lines = (
        _recursive_reader(spark)
        .text(input_dir)
        .filter(
            (F.col("_metadata.file_block_start") == 0) & ~F.col("value").isin("", "\r")
        )
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("position"),
        )
    )
    header_lines = lines.groupBy("file_path").agg(
        F.min_by("value", "position").cast("binary")
    )
    paths_by_header = defaultdict(list)
    for path, line in header_lines.collect():
        text = line.decode(encoding, "replace").partition("\r")[0]
        paths_by_header[tuple(next(csv.reader([text]))) or ("",)].append(path)
    return paths_by_header


def _read_records_with_header(
    spark: SparkSession, input_dir: str, encoding: str, header: tuple, paths: list[str]
) -> DataFrame:
    """Read records from the files that share `header`, stripping the trailing CR left by CRLF."""
    names = [f"field_{index}" for index in range(len(header))]
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*names, "record"]]
    )
    options = {"multiLine": True, "escape": '"', "columnNameOfCorruptRecord": "record"}
    df = _recursive_reader(spark).csv(
        input_dir, string_schema, encoding=encoding, **options
    )
    *fields, last_field = (F.coalesce(name, F.lit("")) for name in names)
    record = F.btrim("record", F.lit("\r\n"))
    is_blank = record.eqNullSafe("") if fields else last_field == "\r"
    fields.append(F.regexp_replace(last_field, r"\r\z", ""))
    quoted_paths = ", ".join(f'"{path}"' for path in paths)
    return (
        df.filter(f"_metadata.file_path IN ({quoted_paths})")
        .filter(~is_blank)
        .select(
            "_metadata.file_path",
            F.monotonically_increasing_id().alias("position"),
            record.alias("record"),
            F.when(F.col("record").isNull(), F.array(*fields))
            .otherwise(F.array())
            .alias("fields"),
            F.lit(list(header)).alias("header"),
        )
    )


def _quote_if_needed(field: Column) -> Column:
    quoted = F.format_string('"%s"', F.replace(field, F.lit('"'), F.lit('""')))
    return F.when(field.rlike('[",\r\n]'), quoted).otherwise(field)


def read_records(
    spark: SparkSession, input_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Recursively read all records from the .csv, .csv.gz and .csv.bz2 files in a directory.

    Files are grouped by header because Spark's reader matches columns by position. The output
    columns are file_path, file_name, record_number (0 for the header), record (as text), fields
    (empty if the field count is wrong) and header. Blank lines are skipped, and a trailing CR in
    a record's last field is treated as part of the line ending.
    """
    paths_by_header = _group_files_by_header(spark, str(input_dir), encoding) or {
        ("",): [""]
    }
    records = union_by_name(
        _read_records_with_header(spark, str(input_dir), encoding, header, paths)
        for header, paths in paths_by_header.items()
    )
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    serialized_record = F.array_join(F.transform("fields", _quote_if_needed), ",")
    return _with_record_number(materialize(records)).select(
        "file_path",
        F.url_decode(encoded_name).alias("file_name"),
        "record_number",
        F.coalesce("record", serialized_record).alias("record"),
        "fields",
        "header",
    )
