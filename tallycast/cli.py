"""Command-line interface for jobs that write tables: `python -m tallycast JOB INPUT OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from tallycast.plans.houses.preparation import (
    house_preparation_from_csv,
    house_upload_preparation,
)
from tallycast.plans.houses.study import house_price_study, house_price_study_from_csv
from tallycast.plans.retail.dashboard import dashboard_refresh
from tallycast.plans.retail.loading import (
    dashboard_from_csv,
    dashboard_from_uploads,
    load_exports,
)
from tallycast.plans.retail.sales import sales_calendar_profile
from tallycast.plans.retail.study import demand_study, demand_study_from_csv
from tallycast.plans.staff.classifiers import attrition_risk_scoring
from tallycast.plans.staff.scoring import staff_scoring_from_csv, staff_upload_scoring
from tallycast.plans.staff.study import attrition_study, attrition_study_from_csv
from tallycast.runtime import get_session
from tallycast.sources.store import TableStore
from tallycast.streaming.ingest import stream_upload_ingest
from tallycast.streaming.loads import (
    monthly_sales_incremental_merge,
    plan_revisions_upsert,
)
from tallycast.streaming.pricing import stream_house_pricing
from tallycast.streaming.sales import (
    stream_region_kpis,
    stream_weekly_alerts,
    stream_weekly_sales,
)

BATCH_JOBS = (
    house_price_study,
    house_price_study_from_csv,
    house_upload_preparation,
    house_preparation_from_csv,
    attrition_study,
    attrition_study_from_csv,
    attrition_risk_scoring,
    staff_upload_scoring,
    staff_scoring_from_csv,
    demand_study,
    demand_study_from_csv,
    dashboard_refresh,
    dashboard_from_uploads,
    dashboard_from_csv,
    load_exports,
    sales_calendar_profile,
    monthly_sales_incremental_merge,
    plan_revisions_upsert,
)
STREAMS = (
    stream_upload_ingest,
    stream_region_kpis,
    stream_weekly_sales,
    stream_weekly_alerts,
    stream_house_pricing,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help, plus `show`."""
    parser = argparse.ArgumentParser(prog="tallycast")
    parser.add_argument(
        "--master", help="Spark master, if the launcher does not set one"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in BATCH_JOBS + STREAMS:
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.add_argument(
            "input", help="the folder of input tables, or of CSV files"
        )
        command.add_argument("output", help="the folder to keep the result tables in")
        command.set_defaults(job=job)
        if job in STREAMS:
            command.add_argument(
                "--every", help="keep running at an interval such as '5 minutes'"
            )
    show = commands.add_parser(
        "show", help="List the tables in an output folder, or print one."
    )
    show.add_argument("output")
    show.add_argument("table", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    spark = get_session(args.master)
    if "job" in args:
        trigger_kwargs = {"every": args.every} if "every" in args else {}
        args.job(spark, args.input, args.output, **trigger_kwargs).show(args.rows)
    elif args.table:
        TableStore(spark, args.output).read(args.table).show(args.rows)
    else:
        print(*TableStore(spark, args.output).table_names, sep="\n")
