"""Command-line interface to list and run jobs, evaluate measures, run SQL, and load CSV exports."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException, DateTimeException, NumberFormatException
from pyspark.sql import DataFrame, SparkSession

from starkpi.measures import Between, format_measures
from starkpi.measures.catalog import BUILT_IN_MEASURES
from starkpi.plans.dashboard.jobs import adhoc_measure_evaluation
from starkpi.plans.quality.totals import control_totals
from starkpi.registry import Job, discover_jobs
from starkpi.roles import ROLE_ZONES, for_role, for_user
from starkpi.schema import ROLE_GRANTS, STAR_TABLES
from starkpi.session import build_session
from starkpi.sources.catalog import create_views
from starkpi.sources.csv_files import read_csv
from starkpi.sources.jdbc import Database
from starkpi.sources.parquet import read_star, read_table, write_star

# Job parameters that have a dedicated CLI flag.
_OPTIONS = {
    "data_dir": "--data",
    "output": "--output",
    "database": "--database",
    "filters": "--filter",
    "role": "--role",
    "user": "--user",
}
# Parsers for `--set` values, keyed by the job parameter's type annotation.
_TYPE_PARSERS = {
    "int": int,
    "date": date.fromisoformat,
    "str": str,
    "Sequence[str]": lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in discover_jobs().items():
            settings = (
                f" [{', '.join(_get_job_param_parsers(job))}]"
                if _get_job_param_parsers(job)
                else ""
            )
            print(f"{name:38}{inspect.getdoc(job).splitlines()[0]}{settings}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starkpi").setLevel(logging.INFO)
    try:
        result_df = arguments.perform(arguments)
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show(arguments.rows, truncate=False)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        DateTimeException,
        NumberFormatException,
    ) as exc:
        parser.exit(1, f"starkpi: {str(exc).strip().splitlines()[0]}\n")


def _get_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"starkpi {arguments.command}", arguments.master
    )


def _get_job_param_parsers(job: Job) -> dict[str, Callable[[str], Any]]:
    """Map each job parameter configurable with `--set` to its value parser."""
    _, *parameters = inspect.signature(job).parameters.values()
    param_types = {
        p.name: p.annotation.removesuffix(" | None")
        for p in parameters
        if p.name not in _OPTIONS
    }
    return {
        name: _TYPE_PARSERS[type_name]
        for name, type_name in param_types.items()
        if type_name in _TYPE_PARSERS
    }


def _get_filters(arguments: argparse.Namespace) -> dict[str, Any] | None:
    if len(dict(arguments.filter)) < len(arguments.filter):
        raise ValueError(
            "give one --filter per column, with its values separated by commas"
        )
    return dict(arguments.filter) or None


def _run(arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs().get(arguments.job)
    if job is None:
        raise ValueError(
            f"unknown job {arguments.job!r}; 'starkpi list' shows them all"
        )
    cli_values = {**vars(arguments), "filters": _get_filters(arguments)}
    job_kwargs = {
        name: cli_values[name] for name in _OPTIONS if cli_values[name] is not None
    }
    parameters = inspect.signature(job).parameters
    for name, flag in _OPTIONS.items():
        if name in job_kwargs and name not in parameters:
            raise ValueError(f"{arguments.job} takes no {flag}")
        if (
            name in parameters
            and name not in job_kwargs
            and parameters[name].default is inspect.Parameter.empty
        ):
            raise ValueError(f"{arguments.job} needs {flag}")

    param_parsers = _get_job_param_parsers(job)
    for assignment in arguments.set:
        name, _, value = assignment.partition("=")
        if name not in param_parsers:
            raise ValueError(
                f"{arguments.job} has no setting {name!r}; it has {list(param_parsers)}"
            )
        job_kwargs[name] = param_parsers[name](value)
    return job(_get_session(arguments), **job_kwargs)


def _run_evaluate(arguments: argparse.Namespace) -> DataFrame:
    job_args = [
        arguments.measures,
        arguments.by,
        _get_filters(arguments),
        arguments.role,
        arguments.totals,
        arguments.user,
    ]
    result_df = adhoc_measure_evaluation(
        _get_session(arguments), arguments.data_dir, *job_args
    )
    result_df = result_df.orderBy(*result_df.columns)
    return format_measures(result_df) if arguments.formatted else result_df


def _run_sql(arguments: argparse.Namespace) -> DataFrame:
    spark = _get_session(arguments)
    star = read_star(spark, arguments.data_dir)
    if arguments.user:
        star = for_user(
            star, read_table(spark, arguments.data_dir, ROLE_GRANTS), arguments.user
        )
    create_views(
        for_role(star, arguments.role) if arguments.role else star, dict(arguments.name)
    )
    return spark.sql(arguments.statement)


def _run_load_csv(arguments: argparse.Namespace) -> DataFrame:
    star = read_csv(_get_session(arguments), arguments.folder, dict(arguments.name))
    return control_totals(write_star(star, arguments.output, cluster=False))


def _parse_table_mapping(text: str) -> tuple[str, str]:
    table, _, name = text.partition("=")
    if table not in STAR_TABLES or not name:
        raise argparse.ArgumentTypeError(
            f"write TABLE=NAME, where TABLE is one of {', '.join(STAR_TABLES)}"
        )
    return table, name


def _parse_slicer(text: str) -> tuple[str, Any]:
    column, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("write COLUMN=A,B or COLUMN=LOW..HIGH")
    low, range_separator, high = value.partition("..")
    return column, (
        Between(low or None, high or None) if range_separator else value.split(",")
    )


def _load_database_config(path: str) -> Database:
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    common, data, slicers, role, table_names = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument("--master", help="the Spark master, if not the configured one")
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=40, help="how many rows to print otherwise"
    )
    data.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        metavar="FOLDER",
        help="where the tables are",
    )
    slicers.add_argument(
        "--filter",
        type=_parse_slicer,
        action="append",
        default=[],
        help="COLUMN=A,B or COLUMN=LOW..HIGH",
    )
    role.add_argument("--role", choices=ROLE_ZONES, help="see only this role's sales")
    role.add_argument(
        "--user", metavar="ADDRESS", help="see only the sales of this user's roles"
    )
    table_names.add_argument(
        "--name",
        type=_parse_table_mapping,
        action="append",
        default=[],
        help="such as sales=Ventas",
    )

    parser = argparse.ArgumentParser(
        prog="starkpi", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[common, slicers, role], help="run a job"
    )
    run.add_argument("job")
    run.add_argument(
        "--data",
        dest="data_dir",
        metavar="FOLDER",
        help="where the tables are, if the job reads any",
    )
    run.add_argument(
        "--output", metavar="FOLDER", help="where a job that stores tables keeps them"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting shown by 'list'",
    )
    run.add_argument(
        "--database",
        type=_load_database_config,
        metavar="FILE",
        help="connection settings, as JSON",
    )
    run.set_defaults(perform=_run)

    evaluate = subparsers.add_parser(
        "evaluate", parents=[common, data, slicers, role], help="evaluate measures"
    )
    evaluate.add_argument(
        "measures",
        nargs="+",
        choices=BUILT_IN_MEASURES,
        metavar="MEASURE",
        help=", ".join(BUILT_IN_MEASURES),
    )
    evaluate.add_argument(
        "--by", nargs="+", default=[], metavar="COLUMN", help="such as calendar.anio"
    )
    evaluate.add_argument(
        "--totals", action="store_true", help="add subtotals and the grand total"
    )
    evaluate.add_argument(
        "--formatted", action="store_true", help="show currency and percent text"
    )
    evaluate.set_defaults(perform=_run_evaluate)

    sql = subparsers.add_parser(
        "sql",
        parents=[common, data, role, table_names],
        help="query the star in Spark SQL",
    )
    sql.add_argument("statement")
    sql.set_defaults(perform=_run_sql)

    load_csv = subparsers.add_parser(
        "load-csv",
        parents=[common, table_names],
        help="store five CSV exports as a star",
    )
    load_csv.add_argument("folder", help="where the exports are, each as <table>.csv")
    load_csv.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the star's tables are replaced",
    )
    load_csv.set_defaults(perform=_run_load_csv)
    return parser
