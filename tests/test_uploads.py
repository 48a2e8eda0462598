"""Tests for CSV parsing, using Python's `csv` module as the reference. All test data is synthetic."""

import csv
import gzip
import io
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycast.plans.quality import profiles
from tallycast.plans.retail.loading import load_exports
from tallycast.runtime import create_local_df
from tallycast.sources import uploads
from tallycast.sources.csv import LATIN_1, column_name, read_csv, read_records
from tallycast.sources.store import TableStore
from tallycast.streaming.ingest import stream_upload_ingest
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql, to_tuples


def load_stored_uploads(data_dir: str, dataset: str | None = None) -> list[dict]:
    """Return uploads with their parsed `header` and `records`, optionally filtered by dataset."""
    files = run_sql("SELECT * FROM csv_uploads", data_dir).to_pylist()
    for file in files:
        encoding = "latin-1" if file["dataset"] == "retail" else "utf-8"
        rows = brute_force.parse_csv_rows(file["file_bytes"], encoding)
        file["header"], *file["records"] = rows or [[]]
    return [file for file in files if dataset in (None, file["dataset"])]


def parse_decimal(text: str, limit: int, scale: int) -> Decimal | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)" if scale else r"[+-]?\d+", text):
        return None
    value = Decimal(text)
    return value if abs(value) < limit and value == round(value, scale) else None


def parse_retail_line(header: list[str], record: list[str]) -> tuple | str:
    """Return the record's ten typed values, or its rejection reason."""
    if len(record) != len(header):
        return "malformed"
    fields = defaultdict(str, zip(header, record))
    order_date, ship_date = (
        brute_force.parse_date(fields[name]) for name in ("Order Date", "Ship Date")
    )
    dimensions = (
        fields[name] or None
        for name in ("Region", "Category", "Sub-Category", "Product Name")
    )
    amounts = (parse_decimal(fields[name], 10**10, 4) for name in ("Sales", "Profit"))
    ids = (parse_decimal(fields["Row ID"], 2**63, 0), fields["Order ID"] or None)
    return (
        (*ids, order_date, ship_date, *dimensions, *amounts)
        if order_date
        else "undated"
    )


def parse_retail_records(file: dict) -> list[tuple | str]:
    return [parse_retail_line(file["header"], record) for record in file["records"]]


def assert_same_lines(actual_df, files: list[dict]) -> None:
    expected = {
        line
        for file in files
        for line in parse_retail_records(file)
        if isinstance(line, tuple)
    }
    assert Counter(to_tuples(actual_df.select(*uploads.RETAIL_COLUMNS))) == Counter(
        expected
    )


def test_load_exports_returns_valid_lines_and_quarantines_rejects(
    spark, any_dir, tmp_path
):
    files = load_stored_uploads(any_dir, "retail")
    csv_dir = tmp_path / "exports"
    csv_dir.mkdir()
    for file in files:
        (csv_dir / f"{file['upload_id']}.csv").write_bytes(file["file_bytes"])
    lines_df = load_exports(spark, csv_dir, tmp_path / "out")
    assert_same_lines(lines_df, files)
    for order_date, *date_parts in to_tuples(
        lines_df.select("order_date", *lines_df.columns[-3:])
    ):
        assert date_parts == [
            order_date.year,
            order_date.month,
            (order_date.month + 2) // 3,
        ]
    expected_rejects = [
        (f"{file['upload_id']}.csv", record_number, reason)
        for file in files
        for record_number, reason in enumerate(parse_retail_records(file), start=1)
        if isinstance(reason, str)
    ]
    quarantine_df = TableStore(spark, tmp_path / "out").read("quarantine")
    assert_same_rows(to_tuples(quarantine_df.drop("record")), expected_rejects)


def test_ingest_accounts_for_every_record(spark, any_dir, tmp_path):
    files = load_stored_uploads(any_dir, "retail")
    expected = []
    for file in files:
        parsed = parse_retail_records(file)
        order_dates = [line[2] for line in parsed if isinstance(line, tuple)]
        counts = (
            len(parsed),
            parsed.count("malformed"),
            parsed.count("undated"),
            len(order_dates),
        )
        date_range = (min(order_dates, default=None), max(order_dates, default=None))
        expected.append((file["upload_id"], file["file_name"], *counts, *date_range))
    assert_same_rows(
        to_tuples(stream_upload_ingest(spark, any_dir, tmp_path)), expected
    )
    store = TableStore(spark, tmp_path)
    assert_same_lines(store.read("lines"), files)
    assert store.read("quarantine").count() == sum(row[3] + row[4] for row in expected)


def test_schema_inference(spark, any_dir):
    file_counts = Counter()
    column_values = defaultdict(list)
    for file in load_stored_uploads(any_dir):
        valid_records = [
            record for record in file["records"] if len(record) == len(file["header"])
        ]
        for index, name in enumerate(file["header"]):
            file_counts[file["dataset"], name] += 1
            column_values[file["dataset"], name] += [
                record[index] for record in valid_records
            ]
    type_patterns = {
        "empty": "",
        "integer": r"[+-]?[0-9]+",
        "decimal": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        "text": r"(?s).*",
    }
    expected = []
    for key, values in column_values.items():
        non_empty = [value for value in values if value]
        dtype = next(
            t
            for t, regex in type_patterns.items()
            if all(re.fullmatch(regex, v) for v in non_empty)
        )
        expected.append((*key, file_counts[key], len(values), len(non_empty), dtype))
    assert_same_rows(to_tuples(profiles.csv_schema_inference(spark, any_dir)), expected)


def test_upload_shapes(spark, any_dir):
    expected = []
    for dataset in {file["dataset"] for file in load_stored_uploads(any_dir)}:
        files = load_stored_uploads(any_dir, dataset)
        malformed_flags = [
            len(row) != len(file["header"]) for file in files for row in file["records"]
        ]
        max_columns = max(len(file["header"]) for file in files)
        expected.append(
            (
                dataset,
                len(files),
                len(malformed_flags),
                sum(malformed_flags),
                max_columns,
            )
        )
    assert_same_rows(to_tuples(profiles.upload_shapes(spark, any_dir)), expected)


def round_trip_rows(spark, csv_dir, rows: list, **dialect) -> list[tuple]:
    """Write rows as CSV and parse them back from bytes, asserting that reading from disk agrees."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([("a", "b"), *rows])
    content = buffer.getvalue().encode()
    (csv_dir / "rows.csv").write_bytes(content)
    files_df = create_local_df(spark, [(content,)], "file_bytes binary")
    from_bytes, from_disk = (
        to_tuples(
            records_df.orderBy("record_number").selectExpr("fields[0]", "fields[1]")
        )[1:]
        for records_df in (
            uploads.split_records(
                files_df, uploads.decode_upload(F.lit(False)), keep=[]
            ),
            read_records(spark, csv_dir),
        )
    )
    assert from_disk == [(first, last.removesuffix("\r")) for first, last in from_bytes]
    return from_bytes


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(*[st.text('a,"\r\n \\$é\u2028', max_size=6)] * 2), min_size=25
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_arbitrary_fields_round_trip(spark, tmp_path_factory, rows, quoting):
    assert (
        round_trip_rows(spark, tmp_path_factory.mktemp("rows"), rows, quoting=quoting)
        == rows
    )


def test_very_long_fields_are_not_truncated(spark, tmp_path):
    rows = [('"quoted",\n' * 200_000, "x" * 2_000_000)]
    assert round_trip_rows(spark, tmp_path, rows) == rows


def test_read_records_handles_gzip_nested_dirs_and_special_file_names(spark, tmp_path):
    (tmp_path / "year=2021").mkdir()
    (tmp_path / "year=2021" / "a.csv.gz").write_bytes(
        gzip.compress(b"n,m\n1,2\r\n3,4\n")
    )
    (tmp_path / "b+ '[1]' 5%.CSV").write_bytes(b"\r\nm\r\n\r\n5\r\n")
    (tmp_path / "c.csv").write_bytes("\ufeffn,m\n6,7".encode())
    records_df = read_records(spark, tmp_path).filter("record_number > 0")
    actual_df = uploads.cast_records(
        records_df, {"n": "bigint", "m": "bigint"}, ["file_name"]
    )
    assert to_tuples(actual_df.orderBy("m")) == [
        ("a.csv.gz", 1, 2),
        ("a.csv.gz", 3, 4),
        ("b+ '[1]' 5%.CSV", None, 5),
        ("c.csv", 6, 7),
    ]


def test_read_csv_handles_latin_1_and_escaped_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'Name,Units\r\n"café 5"" x, y",3\r\n'.encode("latin-1")
    )
    assert read_csv(spark, tmp_path, encoding=LATIN_1).collect() == [
        ('café 5" x, y', 3)
    ]
    (tmp_path / "b.csv").write_text("Units,Name\n3,x\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        read_csv(spark, tmp_path, "Name string, Units int").collect()


def test_headers_are_normalized_to_snake_case():
    headers = [
        "Row ID",
        "Sub-Category",
        "YearsAtCompany",
        "Over18",
        "Region",
        "Units (m.)",
    ]
    expected = [
        "row_id",
        "sub_category",
        "years_at_company",
        "over18",
        "sales_region",
        "units_m",
    ]
    assert [column_name(header) for header in headers] == expected
