"""Small input tables for the tests. All people, stores, files and data errors are synthetic."""

import random
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallycast.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "decimal(14,4)": pa.decimal128(14, 4),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
EPOCH = datetime(2020, 1, 1, tzinfo=UTC)
RETAIL_HEADER = "Row ID,Order ID,Order Date,Ship Date,Region,Category,Sub-Category,Product Name,Sales,Profit"
YEARLY_PATTERN = [120, 80, 150, 170, 160, 210, 190, 140, 260, 230, 380, 420]


def add_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet file to a table's directory. Columns missing from a row are null."""
    ddl_tokens = [token.rstrip(",") for token in SCHEMAS[table_name].split()]
    schema = pa.schema(zip(ddl_tokens[::2], map(ARROW_TYPES.get, ddl_tokens[1::2])))
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.0001"))


def make_line(day: date | str | None, amount=10, **columns) -> dict:
    """Build an order line without a `row_id`; use `assign_ids` to add one."""
    order_date = f"{day.day}/{day.month}/{day.year}" if isinstance(day, date) else day
    defaults = {
        "store_id": 1,
        "product_id": 1,
        "sales_region": "West",
        "recorded_at": EPOCH,
    }
    return {
        "order_date": order_date,
        "sales_amount": to_decimal(amount),
        **defaults,
        **columns,
    }


def assign_ids(
    rows: list[dict], id_col: str = "row_id", start_id: int = 2**40
) -> list[dict]:
    return [{**row, id_col: start_id + index} for index, row in enumerate(rows)]


def month(offset: int, day: int = 1) -> date:
    """Return the given day of the month `offset` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, day)


def make_upload(text: str, dataset: str = "retail", name: str = "export.csv") -> dict:
    content = text.encode("latin-1" if dataset == "retail" else "utf-8")
    return {
        "dataset": dataset,
        "file_name": name,
        "received_at": EPOCH,
        "file_bytes": content,
    }


def _make_isolated_series(
    key: int, name: str, amounts: dict[date, object]
) -> list[dict]:
    """Build order lines with their own store, product, region, category and sub-category."""
    dimensions = dict.fromkeys(("sales_region", "category", "sub_category"), name)
    return [
        make_line(d, a, store_id=key, product_id=key, **dimensions)
        for d, a in amounts.items()
    ]


def edge_case_lines() -> list[dict]:
    rng, lines = random.Random(1), []
    for _ in range(1500):
        order_date = date(2019, 12, 23) + timedelta(rng.randrange(1480))
        ship_date = order_date + timedelta(rng.randrange(-2, 9))
        amount = rng.lognormvariate(4, 1) * YEARLY_PATTERN[order_date.month - 1] / 200
        lines.append(
            make_line(
                rng.choice([order_date, f"{order_date:%d/%m/%Y}"]),
                rng.choice([amount] * 12 + [-amount, 0, None]),
                order_id=rng.choice(
                    [f"SO-{rng.randrange(400)}"] * 5 + ["so-1", "", None]
                ),
                ship_date=rng.choice(
                    [f"{ship_date:%d/%m/%Y}"] * 6 + [f"{ship_date}", "", None]
                ),
                store_id=rng.choice([1, 1, 1, 2, 3, -(2**62), None]),
                product_id=rng.choice(
                    [1, rng.randrange(2, 30), rng.randrange(2, 30), None]
                ),
                sales_region=rng.choice(
                    ["West", "East"] * 3 + ["WEST", "West ", "all", "", None]
                ),
                category=rng.choice(
                    ["Furniture", "Technology"] * 3 + ["West", "～", "😀", None]
                ),
                sub_category=rng.choice(
                    ["Desks", "desks", "Pens", "Café", "Café", None]
                ),
                product_name=rng.choice(['Desk, 5" deep', "two\nlines", "", None]),
                profit=to_decimal(rng.choice([rng.uniform(-20, 50), None])),
                recorded_at=EPOCH
                + (order_date - EPOCH.date())
                + timedelta(rng.choice([0, 0, 0, 90])),
            )
        )
    # Deliberately invalid or borderline date strings.
    dates = [
        None,
        "",
        " ",
        "31/02/2021",
        "29/02/2021",
        "29/02/2020",
        "12/31/2021",
        "2021-03-04",
    ]
    dates += [
        " 1/2/2021",
        "1/2/2021 ",
        "1/2/2021\n",
        "1/2/21",
        "001/2/2021",
        "0/1/2021",
    ]
    dates += [
        "1/1/0000",
        "1-2-2021",
        "١/٢/٢٠٢١",
        "1/2/2021 10:00",
        "+1/2/2021",
        "1/2/02021",
    ]
    lines += [make_line(text, sales_region="Undated") for text in dates]
    sundays = [date(2021, 1, 3) + timedelta(weeks=week) for week in range(20)]
    lines += _make_isolated_series(
        101, "constant", {month(i, 9): 0.1 for i in range(45)}
    )
    lines += _make_isolated_series(
        102, "repeating", {month(i): YEARLY_PATTERN[i % 12] for i in range(48)}
    )
    lines += _make_isolated_series(103, "no amounts", {month(0): None, month(40): None})
    lines += _make_isolated_series(104, "fourteen", {month(0): 5, month(13): 7})
    lines += _make_isolated_series(105, "fifteen", {month(0): 5, month(14): 7})
    lines += _make_isolated_series(
        106, "zero base", {month(0): 0.3, month(1): -0.1, month(2): -0.2}
    )
    lines += _make_isolated_series(106, "zero base", {month(13): 1234.5})
    lines += _make_isolated_series(107, "returns", {month(3): -1200.5, month(20): -1})
    lines += _make_isolated_series(108, "almost nothing", {month(5): -0.5})
    lines += _make_isolated_series(
        109, "huge", {month(7, d): "9999999999.9999" for d in (1, 2, 3)}
    )
    lines += _make_isolated_series(110, "steady weeks", dict.fromkeys(sundays, 0.7))
    lines = assign_ids(lines)
    lines += rng.sample(lines, 80) + [lines[0]] * 300
    rng.shuffle(lines)
    return lines


def edge_case_uploads() -> list[dict]:
    """Build deliberately malformed and unusual CSV uploads."""
    csv_lines = [
        RETAIL_HEADER,
        '1,A,01/02/2021,3/2/2021,Côte,Furniture,Desks,"Désk 5"" deep, oak",10.5,-1',
        '1,A,1/2/2021,03/02/2021,"Côte",Furniture,Desks,"Désk 5"" deep, oak",10.50,-1.0',
        '2,A,2/2/2021,soon, West ,Furniture,Desks,"two\r\nlines\n\nand a gap",tbd,',
        "",
        '3,"",5/3/2021,,West,,,bare " quote,99999999999,.5',
        "4.0,B,6/3/2021,,West,Technology,Pens,back\\slash,1e3,+7.",
        "99999999999999999999,B,7/3/2021,,West,Technology,Pens,\x85,0.00001,1.230000",
        "6,C,31/02/2021,,West,Technology,Pens,Pen,1,1",
        "7,C,,,West,Technology,Pens,Pen,1,1",
        "8,C,8/3/2021,,West,Technology,Pens,Pen,1",
        "9,C,8/3/2021,,West,Technology,Pens,Pen,1,1,",
        " ",
        '""',
        ",,,,,,,,,",
    ]
    uploads = [
        make_upload("\r\n".join(csv_lines) + "\r\n\r\n", name="full.csv"),
        make_upload("\r\n".join(csv_lines) + "\r\n\r\n", name="full.csv"),
        make_upload(
            'Sales,"Order Date",Extra,row id\n5,9/9/2022,x,1\n5,9/9/2022,y,2',
            name="few.csv",
        ),
        make_upload("Row ID,Sales\n1,2\n", name="no dates.csv"),
        make_upload("\n\n" + RETAIL_HEADER, name="header.csv"),
        make_upload("", name="empty.csv"),
        make_upload(
            'Title,Units (m.),Year,Note,Code\n"★, II",1.5,+2001,,1\nB,2e-3,"-7",, 2\n',
            "games",
        ),
        make_upload("Title,Year\nC,1999\nshort\n", "games"),
        make_upload("Région\n.\n", "Retail"),
    ]
    return assign_ids(uploads, "upload_id")


def edge_case_plans() -> list[dict]:
    rng = random.Random(2)
    plans = [
        {
            "store_id": rng.choice([1, 2, 3, 999]),
            "category": rng.choice(
                ["Furniture", "Technology", "Office Supplies", "furniture"]
            ),
            "plan_month": month(rng.randrange(38, 51), day=rng.choice([1] * 9 + [15])),
            "planned_amount": to_decimal(rng.choice([0, 100, 100, 250.25, -40, None])),
            "issued_at": EPOCH + timedelta(rng.randrange(3)),
        }
        for _ in range(500)
    ]
    return assign_ids(plans, "plan_id")


def edge_case_listings() -> list[dict]:
    """Build listings where `guestroom` equals `mainroad`, `stories` is constant and `parking` is null."""
    rng, listings = random.Random(3), []
    for index in range(302):
        area = rng.randrange(1000, 9000)
        mainroad = rng.choice(["yes", "no"])
        price = 1000 * round(
            (area * 40 + 50_000 * (mainroad == "yes") + rng.gauss(0, 9000)) / 1000
        )
        listings.append(
            {
                "price": {0: 10_000, 1: 610_000}.get(index)
                or rng.choice([price] * 20 + [None]),
                "area": rng.choice([area] * 20 + [None]),
                "bedrooms": rng.choice([1, 2, 3, None]),
                "bathrooms": rng.choice([1, 2]),
                "stories": rng.choice([3, None]),
                "mainroad": mainroad,
                "guestroom": mainroad,
                "basement": rng.choice(["yes", "no", "YES", "yes ", "", "a.b`c", None]),
                "hotwaterheating": rng.choice(["no", None]),
                "prefarea": ["😀", "～", None][index % 3],
                "furnishingstatus": rng.choice(
                    ["furnished", "semi-furnished", "unfurnished"]
                ),
            }
        )
    listings = assign_ids(listings, "listing_id")
    return listings + [listings[3]] * 100


def edge_case_appraisals() -> list[dict]:
    rng = random.Random(4)
    appraisals = [
        {
            "listing_id": rng.choice([2**40 + rng.randrange(320), 2**40 + 3, None]),
            "appraiser": rng.choice(["agent", "Agent", "", None]),
            "appraised_price": rng.choice([rng.randrange(10**6), 4 * 10**9, None]),
        }
        for _ in range(300)
    ]
    owner_appraisal = {
        "listing_id": 2**40,
        "appraiser": "owner",
        "appraised_price": 12_000,
    }
    return assign_ids([*appraisals, owner_appraisal, owner_appraisal], "appraisal_id")


def edge_case_staff() -> list[dict]:
    """Build 800 employee records, so odd counts give percentages with two-decimal rounding ties."""
    rng = random.Random(5)
    employees = []
    invalid_labels = ["YES", "No ", "", None]
    for _ in range(798):
        overtime = rng.choice(["Yes", "No"])
        income = round(rng.lognormvariate(8, 0.6))
        has_left = rng.random() < 0.05 + 0.3 * (overtime == "Yes") + 0.3 * (
            income < 2000
        )
        employees.append(
            {
                "attrition": rng.choice(
                    ["Yes" if has_left else "No"] * 20 + invalid_labels
                ),
                "age": rng.choice([rng.randrange(18, 66)] * 9 + [None]),
                "department": rng.choice(["Sales", "SALES", "R.&D.", "", None]),
                "employee_count": rng.choice([1, None]),
                "job_level": 2,
                "job_role": rng.choice(["Clerk", "Lead"]),
                "job_satisfaction": rng.randrange(1, 5),
                "monthly_income": rng.choice([income] * 30 + [12 * income, None]),
                "over18": "Y",
                "overtime": overtime,
                "standard_hours": 80,
                "work_life_balance": rng.choice([1, 2, 10, -3, None]),
                "years_at_company": rng.randrange(30),
            }
        )
    employees.append({"attrition": "unknown", "job_role": "Ghost"})
    employees.append({"attrition": "No", "job_role": "Chef"})
    return assign_ids(employees, "employee_number")


def edge_case_ratings() -> list[dict]:
    rng = random.Random(6)
    special_values = [float("nan"), float("inf"), -0.0, 0.0, -3.0, None]
    score_generators = {
        "fine": rng.random,
        "tenths": lambda: rng.randrange(11) / 10,
        "timid": lambda: rng.random() / 2,
        "": lambda: rng.choice(special_values),
        "silent": lambda: float("nan"),
        None: rng.random,
    }
    ratings = [
        {
            "employee_number": rng.choice(
                [2**40 + rng.randrange(850)] * 3 + [2**40, None]
            ),
            "rater": rater,
            "risk_score": generate_score(),
        }
        for rater, generate_score in score_generators.items()
        for _ in range(150)
    ]
    single_class_rating = {
        "employee_number": 2**40 + 799,
        "rater": "once",
        "risk_score": 0.9,
    }
    return assign_ids([*ratings, single_class_rating], "rating_id")


def edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, duplicates, ties, hot keys, near-identical text and boundary cases."""
    return {
        "retail_lines": edge_case_lines(),
        "csv_uploads": edge_case_uploads(),
        "demand_plans": edge_case_plans(),
        "house_listings": edge_case_listings(),
        "price_appraisals": edge_case_appraisals(),
        "employee_records": edge_case_staff(),
        "risk_ratings": edge_case_ratings(),
    }


def minimal_tables() -> dict[str, list[dict]]:
    """Build one row per table, leaving most nullable columns null."""
    plan = {"store_id": 1, "category": "", "plan_month": month(0), "issued_at": EPOCH}
    return {
        "retail_lines": assign_ids([make_line(month(0), None, sub_category="Desks")]),
        "csv_uploads": assign_ids([make_upload("")], "upload_id"),
        "demand_plans": assign_ids([plan], "plan_id"),
        "house_listings": [{"listing_id": 1}],
        "price_appraisals": [{"appraisal_id": 1}],
        "employee_records": [{"employee_number": 1, "attrition": "Yes", "age": 30}],
        "risk_ratings": [{"rating_id": 1}],
    }
