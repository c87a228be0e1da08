"""Load flat-file exports into a dimensional warehouse, verify one, or run a single job over raw tables."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.model import Table
from starloom.operators.integrity import VIOLATIONS, audit, table_totals
from starloom.plans.jobs import find_jobs
from starloom.plans.registry import model as registry
from starloom.plans.registry.folders import FileChangedError, load_folder
from starloom.plans.registry.loads import load_archives
from starloom.plans.rentals import model as rentals
from starloom.plans.rentals.files import stage_files, stage_sound_folders
from starloom.plans.rentals.loads import load_export, refresh_dimensions
from starloom.session import build_session
from starloom.sinks.database import Database
from starloom.sinks.publishing import IncompleteLoadError, read_star
from starloom.sinks.warehouse import ProtectedTableError, Warehouse
from starloom.sources.archives import read_archive_stream, read_archives
from starloom.sources.csv_files import read_csv, read_texts
from starloom.storage import overlaps
from starloom.streaming.registry import stage_archives

# The star schemas that make up each warehouse model.
MODELS = {"registry": (registry.STAR,), "rentals": rentals.STARS}

_QUARANTINE_PREFIXES = ("rejected_", "unusable_", "overlong_")
_ARGUMENT_HELP = {
    "archives": "folder of ZIP files that each hold a CSV file of the same name",
    "years": "folder of semicolon-separated files, one or more per year",
    "exports": "folder whose subfolders hold hosts.csv, listings.csv and calendar.csv",
    "export": "CSV file with the columns of both hosts and listings",
    "calendar": "CSV file of nights",
    "warehouse": "folder of the warehouse's tables",
    "url": "JDBC address of the database",
    "job": "a name that the 'jobs' command lists",
    "data_dir": "folder of raw Parquet tables",
}


def _open_warehouse(root: str, *input_paths: str) -> Warehouse:
    spark = build_session()
    if any(overlaps(spark, root, path) for path in input_paths):
        raise SystemExit(
            "The warehouse folder must lie apart from the input, because its tables are replaced"
        )
    return Warehouse(spark, root)


def _read_model_tables(warehouse: Warehouse, model: str) -> dict[Table, DataFrame]:
    return {
        table: df
        for star in MODELS[model]
        for table, df in read_star(warehouse, star).items()
    }


def _print_load_summary(
    warehouse: Warehouse, tables: Mapping[Table, DataFrame]
) -> None:
    """Print row counts for the loaded tables and the quarantine tables."""
    for row in sorted(table_totals(tables).select("table_name", "row_count").collect()):
        print(f"{row.table_name}: {row.row_count} rows")
    for name in warehouse.table_names():
        if name.startswith(_QUARANTINE_PREFIXES):
            print(
                f"{name}: {warehouse.spark.read.parquet(warehouse.path(name)).count()} rows set aside"
            )


def _load_archives(options: Namespace) -> None:
    """Replace the registry star from a folder of ZIP files."""
    warehouse = _open_warehouse(options.warehouse, options.archives)
    archives = read_archives(warehouse.spark, options.archives)
    _print_load_summary(
        warehouse, load_archives(warehouse, archives, options.row_limit)
    )


def _load_years(options: Namespace) -> None:
    """Bring the registry star up to date with a folder of yearly CSV files, resuming after any stop."""
    warehouse = _open_warehouse(options.warehouse, options.years)
    load_folder(warehouse, options.years, options.row_limit, options.replace_changed)
    _print_load_summary(warehouse, _read_model_tables(warehouse, "registry"))


def _stream_archives(options: Namespace) -> None:
    """Stage the ZIP files that have arrived in a folder since the last run."""
    warehouse = _open_warehouse(options.warehouse, options.archives)
    archives = read_archive_stream(warehouse.spark, options.archives)
    stage_archives(archives, warehouse, options.every, options.star).awaitTermination()


def _load_folders(options: Namespace) -> None:
    """Replace the rentals warehouse from folders of hosts, listings and calendar files."""
    warehouse = _open_warehouse(options.warehouse, options.exports)
    stage = stage_sound_folders if options.strict else stage_files
    stage(warehouse, read_texts(warehouse.spark, options.exports))
    _print_load_summary(warehouse, refresh_dimensions(warehouse))


def _load_export(options: Namespace) -> None:
    """Split one wide listings export and replace the rentals warehouse from it."""
    warehouse = _open_warehouse(options.warehouse, options.export, options.calendar)
    export, calendar = (
        read_csv(warehouse.spark, path, rentals.CSV)
        for path in (options.export, options.calendar)
    )
    _print_load_summary(
        warehouse,
        load_export(warehouse, export, calendar, [options.export, options.calendar]),
    )


def _verify(options: Namespace) -> None:
    """Check that a warehouse is completely loaded and that its constraints hold."""
    tables = _read_model_tables(_open_warehouse(options.warehouse), options.model)
    is_valid = True
    for row in sorted(audit(tables).collect()):
        violations = [f"{row[rule]} {rule}" for rule in VIOLATIONS if row[rule]]
        is_valid &= not violations
        print(f"{row.table_name}: {row.row_count} rows", *violations, sep=", ")
    if not is_valid:
        raise SystemExit("The stored tables break their constraints")


def _publish(options: Namespace) -> None:
    """Copy a warehouse to a SQL database, with its primary and foreign keys."""
    warehouse = _open_warehouse(options.warehouse)
    Database(warehouse.spark, options.url, schema=options.schema).publish(
        _read_model_tables(warehouse, options.model)
    )


def _run_job(options: Namespace) -> None:
    """Run one job over raw Parquet tables."""
    job = find_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"There is no job named {options.job}; 'jobs' lists them")
    output_kwargs = {"output_dir": options.warehouse} if options.warehouse else {}
    if output_kwargs and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} stores no tables in a warehouse folder")
    result = job(build_session(), options.data_dir, **output_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _list_jobs(_: Namespace) -> None:
    """List the jobs that 'run' accepts."""
    for name, job in find_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _parser() -> ArgumentParser:
    parser = ArgumentParser("starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arguments: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg in arguments:
            subparser.add_argument(
                arg,
                help=_ARGUMENT_HELP.get(arg),
                choices=MODELS if arg == "model" else None,
            )
        return subparser

    archives = add_command("registry", _load_archives, "archives", "warehouse")
    archives.add_argument(
        "--row-limit",
        type=int,
        help="take only the first rows of each archive, in whole tens",
    )
    years = add_command("registry-years", _load_years, "years", "warehouse")
    years.add_argument(
        "--row-limit",
        type=int,
        help="take only the first rows of each file, in whole tens",
    )
    years.add_argument(
        "--replace-changed",
        action="store_true",
        help="replace the rows of loaded files that changed",
    )
    stream = add_command("registry-stream", _stream_archives, "archives", "warehouse")
    stream.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    stream.add_argument(
        "--star", action="store_true", help="also add the staged records to the star"
    )
    folders = add_command("rentals", _load_folders, "exports", "warehouse")
    folders.add_argument(
        "--strict", action="store_true", help="skip every folder that has a bad record"
    )
    add_command("rentals-export", _load_export, "export", "calendar", "warehouse")
    add_command("verify", _verify, "model", "warehouse")
    publish = add_command("publish", _publish, "model", "warehouse", "url")
    publish.add_argument("--schema", help="database schema for the tables")
    job = add_command("run", _run_job, "job", "data_dir")
    job.add_argument("--warehouse", help="folder for the tables that the job stores")
    job.add_argument(
        "--result",
        help="new folder for the result; without it the first rows are shown",
    )
    add_command("jobs", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        options.run(options)
    except (IncompleteLoadError, FileChangedError, ProtectedTableError) as error:
        raise SystemExit(str(error)) from error
