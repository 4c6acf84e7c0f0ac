"""Command-line interface for listing jobs, running them and maintaining their stored tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from gaugeworks.plans.metrics.lookback import Grid
from gaugeworks.registry import get_all_jobs
from gaugeworks.session import build_session
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.sources.web import HttpService
from gaugeworks.workspace import Workspace

# Maps each optional job parameter to its CLI flag.
_FLAGS = {
    "workspace": "--workspace",
    "at": "--at",
    "grid": "--range",
    "service": "--network",
    "kafka_servers": "--kafka",
    "csv_folder": "--csv-folder",
    "retries": "--retries",
    "pause": "--pause",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with `argv`, which defaults to the process arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except argparse.ArgumentError as error:
        parser.error(str(error))


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.job]
    if args.step <= 0:
        raise argparse.ArgumentError(None, "--step must be above zero")
    if not (args.data or args.csv_folder or args.kafka):
        raise argparse.ArgumentError(
            None, "--data is required unless the job reads from --csv-folder or --kafka"
        )
    options = {
        "workspace": args.workspace,
        "at": args.at,
        "grid": args.range and Grid(*args.range, timedelta(seconds=args.step)),
        "service": HttpService() if args.network else None,
        "kafka_servers": args.kafka,
        "csv_folder": args.csv_folder,
        "retries": args.retries,
        "pause": args.pause,
    }
    options = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(options.keys() - inspect.signature(job).parameters.keys()):
        raise argparse.ArgumentError(
            None, f"{args.job} takes no {_FLAGS[unsupported[0]]}"
        )

    spark = build_session(args.master)
    if args.workspace:
        options["workspace"] = Workspace.at(spark, args.workspace, args.database_suffix)
    _write_or_show(job(spark, args.data, **options), args.output)


def _show_table(args: argparse.Namespace) -> None:
    df = _table(args).read()
    _write_or_show(df.orderBy(args.order_by) if args.order_by else df, args.output)


def _compact_table(args: argparse.Namespace) -> None:
    table = _table(args)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _table(args: argparse.Namespace) -> VersionedTable:
    return VersionedTable.open(
        Workspace.at(build_session(args.master), args.workspace), args.table
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeworks", description="Spark jobs for sensors and container metrics."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs and what they do").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run one job")
    run.set_defaults(command=_run)
    run.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="JOB",
        help="a name from `gaugeworks list`",
    )
    run.add_argument("--data", help="the folder that holds the input tables")
    run.add_argument(
        "--workspace", help="a lasting folder for stored tables and stream progress"
    )
    run.add_argument(
        "--database-suffix",
        default="",
        help="added to the names of the workspace's databases",
    )
    run.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the time of an instant query or of a refresh",
    )
    run.add_argument(
        "--range",
        type=datetime.fromisoformat,
        nargs=2,
        metavar=("START", "END"),
        help="a time range",
    )
    run.add_argument(
        "--step",
        type=float,
        default=60,
        help="the seconds between the times of --range",
    )
    run.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="keep and follow topics on this Kafka cluster",
    )
    run.add_argument(
        "--csv-folder", help="the folder of sensor CSV files to read, or to export to"
    )
    run.add_argument(
        "--retries",
        type=int,
        choices=range(100),
        metavar="N",
        help="how often a failed call is retried",
    )
    run.add_argument(
        "--pause",
        type=lambda text: timedelta(seconds=float(text)),
        help="the seconds before a retry",
    )
    run.add_argument(
        "--network",
        action="store_true",
        help="really fetch addresses, ignoring the logged answers",
    )

    show = subparsers.add_parser("show", help="read a stored table")
    show.set_defaults(command=_show_table)
    show.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort the rows by these columns"
    )
    compact = subparsers.add_parser(
        "compact",
        help="rewrite a stored table and print the folders it no longer needs",
    )
    compact.set_defaults(command=_compact_table)
    for subparser in (show, compact):
        subparser.add_argument("table", help="the table's folder within the workspace")
        subparser.add_argument(
            "--workspace", required=True, help="the workspace that the job was run in"
        )
    for subparser in (run, show):
        subparser.add_argument(
            "--output",
            help="a new folder for the rows as Parquet (default: print the first)",
        )
    return parser
