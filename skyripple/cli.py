"""The command line: find, convert or search recordings, make or exchange products, run a query."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyripple.jobs.convert import convert, level0_table
from skyripple.jobs.level0_export import export_level0
from skyripple.jobs.level1 import export_level1
from skyripple.jobs.levels import LEVELS
from skyripple.jobs.logs import load_logs
from skyripple.jobs.process import process, product_table
from skyripple.jobs.product_files import export_products, load_product_files
from skyripple.jobs.station_store import StationStore, summarize_station_days
from skyripple.operators.channels import infer_plan_entries
from skyripple.operators.frequencies import PLAN_SCHEMA, FrequencyPlan
from skyripple.operators.phase import PhaseSettings
from skyripple.plans.catalog import all_queries
from skyripple.session import build_session
from skyripple.sources.archive import select_records
from skyripple.sources.layouts import VERSIONS
from skyripple.sources.tables import SCHEMAS
from skyripple.streaming.discovery import catalog_table, discover_files
from skyripple.streaming.uploads import watch_uploads


def _run_convert(args: argparse.Namespace) -> None:
    report_df = convert(
        build_session(args.master),
        args.input_root,
        args.output_root,
        args.inputs or None,
        missing_only=args.missing_only,
        versions=args.versions,
        overwrite=args.overwrite,
    )
    report_df.groupBy("status", "reason").count().orderBy("status", "reason").show()


def _run_process(args: argparse.Namespace) -> None:
    spark, plan = build_session(args.master), None
    if args.frequency_plan:
        plan = FrequencyPlan(
            spark.read.schema(PLAN_SCHEMA).parquet(args.frequency_plan)
        )
    settings = PhaseSettings(
        fs=args.fs, slip_threshold=args.slip_threshold, frequency_plan=plan
    )
    roots = args.input_root, args.output_root
    process(spark, *roots, args.inputs or "", level=args.level, settings=settings)


def _run_export_level0(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    roots = (args.input_root, args.output_root)
    report_df = export_level0(
        spark, *roots, args.inputs or "", overwrite=args.overwrite
    )
    report_df.groupBy("status", "reason").count().orderBy("status", "reason").show()


def _run_export_level1(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    report_df = export_level1(
        spark, args.input_root, args.output_root, args.inputs or ""
    )
    report_df.selectExpr("nvl(reason, 'written') AS outcome").groupBy(
        "outcome"
    ).count().show()


def _run_catalog(args: argparse.Namespace) -> None:
    table = catalog_table(build_session(args.master), args.catalog_root)
    discover_files(table, {root: root for root in args.roots}, pause_seconds=args.every)


def _run_watch(args: argparse.Namespace) -> None:
    table = level0_table(build_session(args.master), args.output_root)
    watch_uploads(table, args.upload_root, pause_seconds=args.every)


def _run_export(args: argparse.Namespace) -> None:
    table = product_table(build_session(args.master), args.products_root, args.level)
    export_products(table, args.level, args.output_root)


def _read_stations(args: argparse.Namespace) -> DataFrame:
    return (
        build_session(args.master)
        .read.schema(SCHEMAS["stations"])
        .parquet(args.stations)
    )


def _run_load_products(args: argparse.Namespace) -> None:
    load_product_files(
        _read_stations(args), args.input_root, args.output_root, args.inputs or ""
    )


def _run_relocate(args: argparse.Namespace) -> None:
    n_moved = StationStore(build_session(args.master), args.store_root).relocate(
        _read_stations(args)
    )
    print(f"{n_moved} recordings moved")


def _run_load_logs(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    n_logs = load_logs(
        spark, args.input_root, args.output_root, args.inputs or "", args.redo
    )
    print(f"{n_logs} logs loaded")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _run_select(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    _write_or_show(
        select_records(spark, args.input_root, args.selection, args.columns),
        args.output,
    )


def _run_station(args: argparse.Namespace) -> None:
    store = StationStore(build_session(args.master), args.store_root)
    df = store.read(args.ids or None, args.days)
    _write_or_show(summarize_station_days(df) if args.summary else df, args.output)


def _run_measure_channels(args: argparse.Namespace) -> None:
    records_df = level0_table(build_session(args.master), args.level0_root).rows()
    _write_or_show(
        infer_plan_entries(records_df.where("datetime IS NOT NULL")), args.output
    )


def _run_query(args: argparse.Namespace) -> None:
    _write_or_show(
        all_queries()[args.name](build_session(args.master), args.data_dir), args.output
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyripple", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit has set it")
    subparsers = parser.add_subparsers(required=True)

    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument("input_root")
    io_args.add_argument("output_root")
    io_args.add_argument(
        "inputs", nargs="*", help="files, folders or patterns under the input root"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the result, instead of a preview"
    )
    polling_args = argparse.ArgumentParser(add_help=False)
    polling_args.add_argument(
        "--every", type=float, help="seconds after which to look again"
    )

    command = subparsers.add_parser(
        "catalog", parents=[polling_args], help="list new files of folders"
    )
    command.add_argument("catalog_root")
    command.add_argument("roots", nargs="+")
    command.set_defaults(run=_run_catalog)

    command = subparsers.add_parser(
        "watch", parents=[polling_args], help="new uploads to level 0"
    )
    command.add_argument("upload_root")
    command.add_argument("output_root")
    command.set_defaults(run=_run_watch)

    command = subparsers.add_parser(
        "select", parents=[output_args], help="query raw recordings in place"
    )
    command.add_argument("input_root")
    command.add_argument(
        "selection", help="SQL condition, such as 'lat0 < 0 AND elev > 20'"
    )
    command.add_argument("--columns", nargs="+")
    command.set_defaults(run=_run_select)

    command = subparsers.add_parser(
        "convert", parents=[io_args], help="raw recordings to level 0"
    )
    command.add_argument(
        "--missing-only", action="store_true", help="all that have no output yet"
    )
    command.add_argument("--versions", nargs="+", choices=VERSIONS)
    command.add_argument("--overwrite", action="store_true")
    command.set_defaults(run=_run_convert)

    command = subparsers.add_parser(
        "process", parents=[io_args], help="recordings to level 2 or 3"
    )
    command.add_argument("--level", choices=LEVELS, default="lvl3")
    command.add_argument(
        "--fs", type=int, help="sampling rate in Hz, instead of detecting it"
    )
    command.add_argument(
        "--slip-threshold", type=float, help="in radians, instead of one at L1"
    )
    command.add_argument(
        "--frequency-plan", help="Parquet table of frequencies by validity period"
    )
    command.set_defaults(run=_run_process)

    command = subparsers.add_parser(
        "export-lvl0", parents=[io_args], help="one level-0 file each"
    )
    command.add_argument("--overwrite", action="store_true")
    command.set_defaults(run=_run_export_level0)

    command = subparsers.add_parser(
        "export-lvl1", parents=[io_args], help="one level-1 file each"
    )
    command.set_defaults(run=_run_export_level1)

    command = subparsers.add_parser(
        "export", help="publish products as one file per recording"
    )
    command.add_argument("products_root", help="the output root of the process command")
    command.add_argument("output_root")
    command.add_argument("--level", choices=LEVELS, default="lvl3")
    command.set_defaults(run=_run_export)

    command = subparsers.add_parser(
        "load-products", parents=[io_args], help="combine product files"
    )
    command.add_argument(
        "--stations", required=True, help="Parquet table of the stations"
    )
    command.set_defaults(run=_run_load_products)

    command = subparsers.add_parser(
        "load-logs", parents=[io_args], help="commercial receivers' logs"
    )
    command.add_argument(
        "--redo", action="store_true", help="also those already loaded"
    )
    command.set_defaults(run=_run_load_logs)

    command = subparsers.add_parser(
        "station", parents=[output_args], help="read the station store"
    )
    command.add_argument("store_root")
    command.add_argument(
        "ids", nargs="*", help="station ids or 'unmatched'; all by default"
    )
    command.add_argument("--days", nargs="+", help="such as 2025-03-02")
    command.add_argument(
        "--summary", action="store_true", help="one row per station and day"
    )
    command.set_defaults(run=_run_station)

    command = subparsers.add_parser(
        "relocate", help="fit the station store to changed stations"
    )
    command.add_argument("store_root")
    command.add_argument(
        "--stations", required=True, help="Parquet table of the stations"
    )
    command.set_defaults(run=_run_relocate)

    command = subparsers.add_parser(
        "channels", parents=[output_args], help="measure a frequency plan"
    )
    command.add_argument("level0_root", help="the output root of the convert command")
    command.set_defaults(run=_run_measure_channels)

    command = subparsers.add_parser(
        "query", parents=[output_args], help="run a ready-made query"
    )
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("data_dir")
    command.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skyripple").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)
