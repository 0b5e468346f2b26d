"""Audits, KPIs and loss analysis for a fleet of solar plants."""

import argparse
import inspect
import logging
from argparse import Namespace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.clock import Period
from sunledger.plans import loading, stages, summaries
from sunledger.plans.fleet import RAW_TABLES, Fleet
from sunledger.queries.catalog import JOBS, QUERIES, Query
from sunledger.scratch import temporary_checkpoints
from sunledger.session import build_session
from sunledger.settings import DEFAULTS
from sunledger.sources import deliveries, inputs
from sunledger.sources.landing import stream_arrivals
from sunledger.sources.tables import Warehouse
from sunledger.streaming.ingest import start_deliveries_stream

STAGES = {stage.name: stage for stage in stages.STAGES}


def _parse_period(text: str) -> Period:
    first_day, last_day = map(date.fromisoformat, text.split(".."))
    if first_day > last_day:
        raise argparse.ArgumentTypeError("the first day must not be after the last")
    return Period(first_day, last_day)


def _parse_scenario(text: str) -> tuple[str, dict]:
    """Parse NAME=VALUE into a single-override scenario, using the text as its name."""
    name, value = text.split("=")
    field = "grid" if name in vars(DEFAULTS.grid) else name
    return text, {field: getattr(DEFAULTS.with_text(name, value), field)}


def _get_options(entry: Query, args: Namespace) -> dict:
    options = {"settings": args.settings} if args.set else {}
    options |= {"every": args.every} if args.every else {}
    options |= {name: True for name in FLAG_HELP if getattr(args, name, False)}
    options |= {"periods": args.period} if args.period else {}
    options |= (
        {"scenarios": {"base": {}} | dict(args.scenario)} if args.scenario else {}
    )
    if not options.keys() <= inspect.signature(entry).parameters.keys():
        raise SystemExit(f"sunledger: {args.name} doesn't take these options")
    return options


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    query = QUERIES[args.name]
    result = query(spark, args.data, **_get_options(query, args))
    if args.output is None:
        return result
    return Warehouse.open(spark, args.output).table(args.name).replace(result)


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    job = JOBS[args.name]
    return job(spark, args.data, args.output, **_get_options(job, args))


def _run_stage(spark: SparkSession, args: Namespace) -> DataFrame:
    stage = STAGES[args.name]
    warehouse = Warehouse.open(spark, args.output)
    version = inputs.compute_input_version(spark, args.data, RAW_TABLES)
    fleet = Fleet.from_folder(spark, args.data, args.settings)
    stages.run_stage(stage, fleet, warehouse, version, args.force)
    return summaries.get_table_counts(warehouse, stage.tables)


def _check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    manifest = inputs.read_reference_table(spark, args.manifest, "source_files")
    return deliveries.find_line_faults(deliveries.parse_folder(args.landing, manifest))


def _reconcile_files(spark: SparkSession, args: Namespace) -> DataFrame:
    manifest = inputs.read_reference_table(spark, args.manifest, "source_files")
    return loading.reconcile_files(
        args.landing, manifest, Warehouse.open(spark, args.output)
    )


def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse.open(spark, args.output)
    manifest = inputs.read_reference_table(spark, args.manifest, "source_files")
    if args.scale_factors is None:
        return loading.load_files(args.landing, manifest, warehouse)
    factors = inputs.read_reference_table(spark, args.scale_factors, "dc_scale_factors")
    return loading.analyse_files(
        args.landing, manifest, factors, warehouse, args.settings
    )


def _stream_files(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse.open(spark, args.output)
    start_deliveries_stream(
        stream_arrivals(spark, args.landing),
        lambda: inputs.read_reference_table(spark, args.manifest, "source_files"),
        warehouse,
        args.every,
    ).awaitTermination()
    return summaries.summarize_loaded_plants(warehouse)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.data:
        inputs.register_views(spark, args.data)
    if args.output:
        Warehouse.open(spark, args.output).register_views()
    return spark.sql(args.statement)


def _list_folders(spark: SparkSession, args: Namespace) -> None:
    for table in Warehouse.open(spark, args.output).contents():
        for folder in table.unused_folders() if args.unused else table.folders():
            print(folder)


def _compact_tables(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse.open(spark, args.output)
    for name in args.tables or warehouse.table_names():
        warehouse.consolidate(name)


FLAG_HELP = {
    "force": "rebuild even what seems to be up to date",
    "final": "for streams that close days: the input is complete, so close its last day too",
}
OPTION_HELP = {
    "data": "folder with the input tables as <name>.parquet, or the output folder of a load",
    "output": "folder in which tables are stored",
    "landing": "folder with the delivered CSV files",
    "manifest": "list of those files, as CSV or Parquet",
    "scale-factors": "list of DC corrections, as CSV or Parquet; with it all stages are run too",
    "every": 'keep running and look for new files this often, such as "1 minute"',
    "set": "change a setting, such as good_sun=0.25 or first_day=2025-03-24; may be repeated",
    "period": "for run_by_period: days such as 2025-03-01..2025-03-31; may be repeated",
    "scenario": "for assumption_sensitivity: a change such as gamma=-0.0035; may be repeated",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("sunledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all queries and jobs")

    def add_command(
        name, handler, help_text, required=(), optional=(), configurable=False
    ):
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(run=handler, set=[], every=None, period=None, scenario=None)
        for option in (*required, *optional):
            sub.add_argument(
                f"--{option}", required=option in required, help=OPTION_HELP[option]
            )
        if configurable:
            sub.add_argument(
                "--set", action="append", metavar="NAME=VALUE", help=OPTION_HELP["set"]
            )
        sub.add_argument(
            "--rows", type=int, default=40, help="how many result rows to print"
        )
        return sub

    query = add_command(
        "query",
        _run_query,
        "compute one result",
        ["data"],
        ["output"],
        configurable=True,
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--scenario",
        action="append",
        type=_parse_scenario,
        help=OPTION_HELP["scenario"],
    )
    job = add_command(
        "job", _run_job, "run a job", ["data", "output"], ["every"], configurable=True
    )
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--period", action="append", type=_parse_period, help=OPTION_HELP["period"]
    )
    stage = add_command(
        "stage",
        _run_stage,
        "run one stage alone",
        ["data", "output"],
        configurable=True,
    )
    stage.add_argument("name", choices=STAGES)
    for sub, flag in ((job, "force"), (job, "final"), (stage, "force")):
        sub.add_argument(f"--{flag}", action="store_true", help=FLAG_HELP[flag])

    file_options = ["landing", "manifest"]
    add_command(
        "check-files",
        _check_files,
        "list the CSV lines that would fail a load",
        file_options,
    )
    load_options = [*file_options, "output"]
    add_command(
        "reconcile-files",
        _reconcile_files,
        "find absent and unlisted CSV files",
        load_options,
    )
    add_command(
        "load-files",
        _load_files,
        "load CSV files",
        load_options,
        ["scale-factors"],
        configurable=True,
    )
    add_command(
        "follow-files",
        _stream_files,
        "load only new CSV files",
        load_options,
        ["every"],
    )

    sql = add_command(
        "sql",
        _run_sql,
        "run SQL on input and stored tables",
        optional=["data", "output"],
    )
    sql.add_argument("statement")
    folders = add_command(
        "folders", _list_folders, "show where tables and exports lie", ["output"]
    )
    folders.add_argument(
        "--unused", action="store_true", help="show those that may be expired"
    )
    compact = add_command(
        "consolidate", _compact_tables, "rewrite tables as one batch each", ["output"]
    )
    compact.add_argument("tables", nargs="*", metavar="TABLE", help="by default all")
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for kind, entries in (("query", QUERIES), ("job", JOBS)):
            for name, entry in entries.items():
                print(f"{kind:6}{name:32}{entry.__doc__}")
        return

    args.settings = DEFAULTS
    for override in args.set:
        name, _, text = override.partition("=")
        try:
            args.settings = args.settings.with_text(name, text)
        except ValueError as error:
            parser.error(f"--set {override}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sunledger").setLevel(logging.INFO)
    with temporary_checkpoints():
        try:
            result = args.run(build_session(), args)
        except (
            AnalysisException,
            FileNotFoundError,
            stages.UnfinishedStageError,
        ) as error:
            parser.exit(1, f"sunledger: {error}\n")
        if result is not None:
            result.show(args.rows, truncate=False)
