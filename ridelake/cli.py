"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import ridelake
from ridelake import commands
from ridelake.functions.times import ANALYSIS_PERIOD
from ridelake.plans.catchup import FIRST_RUN_DATE
from ridelake.queries import QUERIES
from ridelake.session import build_session
from ridelake.storage.warehouse import DEFAULT_DATABASE, Warehouse

JOBS = [
    commands.run,
    commands.land_archives,
    commands.land_files,
    commands.watch,
    commands.catch_up,
    commands.build_table,
    commands.update_table,
    commands.build_reports,
    commands.build_catalog,
    commands.build_mart,
    commands.sql,
    commands.unpack,
    commands.audit,
    commands.validate,
    commands.reconcile,
    commands.apply_reloads,
    commands.compact,
    commands.compact_landing,
    commands.expire,
    commands.import_objects,
    commands.migrate,
    commands.follow,
    commands.close_hours,
]


def _date_argument(help_text: str, default: date | None = None) -> dict:
    return {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "default": default,
        "help": help_text,
    }


# argparse settings for each job parameter. Those with a default become options; the rest are
# positional.
_PARAMETERS = {
    "source": {
        "help": "a folder of files, or a *.parquet table with one file in each row"
    },
    "folder": {"help": "the folder into which finished files are moved"},
    "warehouse": {"help": "the folder under which the jobs keep their tables"},
    "data_dir": {"help": "the folder that holds the input tables"},
    "stream": {"choices": commands.STREAMS, "help": "the job to run"},
    "statement": {"help": "a query such as 'SELECT * FROM ridelake.daily_trips'"},
    "every": {
        "default": None,
        "help": "keep running, at an interval such as '1 minute'",
    },
    "clustered": {
        "default": None,
        "action": BooleanOptionalAction,
        "help": "sort by station",
    },
    "incremental": {
        "default": False,
        "action": "store_true",
        "help": "rewrite touched dates only",
    },
    "min_age_days": {
        "default": 7.0,
        "type": float,
        "help": "time since replacement (%(default)s)",
    },
    "dry_run": {
        "default": False,
        "action": "store_true",
        "help": "only report, and write nothing",
    },
    "last_year": {
        "default": None,
        "type": int,
        "help": "later starts close no hour (this year)",
    },
    "final": {
        "default": False,
        "action": "store_true",
        "help": "no more input: close all hours",
    },
    "first_day": _date_argument(
        "start of the analysis period (%(default)s)", ANALYSIS_PERIOD.first_day
    ),
    "last_day": _date_argument(
        "end of the analysis period (%(default)s)", ANALYSIS_PERIOD.last_day
    ),
    "since": _date_argument(
        "the day of the very first run (%(default)s)", FIRST_RUN_DATE
    ),
    "through": _date_argument("the last day to run (that of the latest delivery)"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, then print its result or write it as Parquet."""
    args = vars(_parser().parse_args(argv))
    if args.pop("command") == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(ridelake.__name__).setLevel(logging.INFO)
    output_path = args.pop("output")
    n_rows = args.pop("show")
    action = args.pop("action")
    result = action(build_session(args.pop("master")), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=False)


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    warehouse: str,
    database: str,
    **values,
) -> DataFrame:
    return job(warehouse=Warehouse(spark, warehouse, database), **values)


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return QUERIES[name](spark, data_dir)


def _parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="where Spark runs, unless spark-submit decides that"
    )
    common.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    common.add_argument(
        "--show", type=int, default=50, help="otherwise print so many rows (50)"
    )

    parser = ArgumentParser(prog="ridelake", description=ridelake.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        help_args = {"help": job.__doc__, "description": job.__doc__}
        command = subparsers.add_parser(
            _to_kebab_case(job.__name__), parents=[common], **help_args
        )
        command.set_defaults(action=_run_job, job=job)
        command.add_argument(
            "--database", default=DEFAULT_DATABASE, help="where views go"
        )
        for name in inspect.signature(job).parameters:
            is_option = "default" in _PARAMETERS[name]
            flag = f"--{_to_kebab_case(name)}" if is_option else name
            command.add_argument(flag, **_PARAMETERS[name])

    query = subparsers.add_parser(
        "query", parents=[common], help="Run one ready-made query."
    )
    query.set_defaults(action=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="as shown by 'ridelake list'"
    )
    query.add_argument(
        "data_dir", help="the folder that holds the input tables, or a warehouse"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
