"""Run the library's jobs from a shell, spark-submit or a scheduler."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from pathlib import Path
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import DataError
from tillhouse.operators.experiments.design import ExperimentDesign
from tillhouse.operators.experiments.readout import flatten_results
from tillhouse.operators.facts import purchased_between
from tillhouse.operators.measures import evaluate_measures
from tillhouse.plans import incremental, lakehouse, serving
from tillhouse.plans.dashboard import serve_dashboard
from tillhouse.plans.experiments import run_order_experiment
from tillhouse.plans.lake import DAILY_MART, GOLD, Lake
from tillhouse.plans.refresh import WeeklyRefresh, current_week
from tillhouse.plans.silver import read_silver
from tillhouse.plans.star import STAR_SOURCES, publish_star
from tillhouse.queries import (
    analysis,
    changes,
    experiments,
    landing,
    marts,
    models,
    quality,
    reporting,
)
from tillhouse.session import build_session
from tillhouse.sources import schemas
from tillhouse.sources.csv_files import CsvDelivery
from tillhouse.streaming.job import read_parquet_stream
from tillhouse.streaming.landing import FileIngest
from tillhouse.streaming.monitors import ExperimentMonitor, QualityMonitor
from tillhouse.streaming.orders import DailyKpis, OrderUpsert, OverdueOrders
from tillhouse.streaming.sellers import SellerTotals

QUERIES = {
    name: function
    for module in (
        marts,
        reporting,
        analysis,
        quality,
        landing,
        experiments,
        changes,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming job name -> (job class, source table spec, optional static table name).
STREAMS = {
    "file-ingest": (FileIngest, schemas.LANDED_FILES, None),
    "order-upsert": (OrderUpsert, schemas.ORDER_CHANGES, None),
    "daily-kpis": (DailyKpis, schemas.ORDER_CHANGES, "payments"),
    "overdue-orders": (OverdueOrders, schemas.ORDER_CHANGES, None),
    "quality-monitor": (QualityMonitor, schemas.ORDER_CHANGES, "customers"),
    "experiment-monitor": (ExperimentMonitor, schemas.EXPOSURES, None),
    "seller-totals": (SellerTotals, schemas.ORDER_ITEMS, None),
}


def _delivery_from_args(args: Namespace) -> CsvDelivery:
    return CsvDelivery(args.exports, dict(args.file_name), args.infer_types)


def _design_from_args(args: Namespace) -> ExperimentDesign:
    return ExperimentDesign(
        *[getattr(args, field.name) for field in fields(ExperimentDesign)]
    )


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build bronze, silver and quality-gated gold tables from the eight CSV exports."""
    lake = lakehouse.build_lakehouse(
        spark, _delivery_from_args(args), args.lake, args.report, args.bucketed
    )
    return serving.build_inventory(lake)


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild gold from the stored silver layer."""
    return serving.build_inventory(
        lakehouse.rebuild_gold(spark, args.lake, args.report)
    )


def _compact_build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and register the narrow fact and the daily figures from five exports, without a gate."""
    lakehouse.build_compact(spark, _delivery_from_args(args), args.lake, args.database)
    return serving.build_inventory(Lake(spark, args.lake))


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the stored gold tables in the session's catalog."""
    lake = Lake(spark, args.lake)
    serving.register_gold(lake, args.database, serving.read_existing_tables(lake, GOLD))


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Bring gold up to date with the order changes since the last build."""
    changes_df = spark.read.parquet(args.changes)
    incremental.apply_change_feed(
        Lake(spark, args.lake), changes_df, gated=not args.skip_gate
    )


def _experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rehearse an A/B test on the gold fact, with synthetic outcomes."""
    return flatten_results(
        run_order_experiment(spark, args.fact, args.output, _design_from_args(args))
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the build and then the experiment, skipping what this run has already finished."""
    lake = Lake(spark, args.lake)
    refresh = WeeklyRefresh(
        _delivery_from_args(args),
        lake,
        args.run_id,
        _design_from_args(args),
        args.bucketed,
    )
    refresh.run()
    return refresh.headlines()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL file over the stored silver and gold tables."""
    return serving.query_lake(
        Lake(spark, args.lake), args.file.read_text("utf-8"), dict(args.parameter)
    )


def _star(spark: SparkSession, args: Namespace) -> None:
    """Publish and register the star schema, from the stored silver tables and order fact."""
    lake = Lake(spark, args.lake)
    publish_star(lake, read_silver(lake, STAR_SOURCES), lake.read_fact(), args.database)


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Serve the cards, trends, top sellers and experiment decision from the stored gold tables."""
    return serve_dashboard(
        spark, Lake(spark, args.lake).path(GOLD), args.start, args.end
    )


def _measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the business measures on the stored order fact, by any of its columns."""
    fact_df = Lake(spark, args.lake).read_fact()
    if args.start or args.end:
        fact_df = fact_df.filter(
            purchased_between(args.start or date.min, args.end or date.max)
        )
    return evaluate_measures(fact_df, args.by)


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the stored daily mart as date-ordered CSV for BI tools."""
    return serving.export_kpis(
        Lake(spark, args.lake).read(GOLD, DAILY_MART), args.output
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries over a folder of raw Parquet tables."""
    query = QUERIES[args.query]
    type_hints = get_type_hints(query)
    return query(
        spark,
        args.data,
        **{
            name: _parse_typed_arg(text, type_hints.get(name))
            for name, text in args.set
        },
    )


def _parse_typed_arg(text: str, annotation: object) -> object:
    """Parse a command-line argument as its annotated type. Timestamps without an offset default to UTC."""
    types = get_args(annotation) or (annotation,)
    if datetime in types:
        timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if date in types:
        return date.fromisoformat(text)
    return int(text) if int in types else text


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    job_class, spec, static_table = STREAMS[args.job]
    static_dfs = [spark.read.parquet(args.static)] if static_table else []
    job = job_class(spark, args.output, *static_dfs)
    stream_df = read_parquet_stream(
        spark, args.feed, spec, maxFilesPerTrigger=args.files_per_batch
    )
    job.start(stream_df, args.every).awaitTermination()
    return job.result()


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _create_parser() -> ArgumentParser:
    exports, lake, report, buckets = (ArgumentParser(add_help=False) for _ in range(4))
    database, design, save, date_range = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    key_value_options = {"type": _pair, "action": "append", "default": []}
    exports.add_argument("exports", help="folder of CSV exports")
    exports.add_argument(
        "--file-name",
        metavar="TABLE=FILE",
        help="if not TABLE.csv",
        **key_value_options,
    )
    exports.add_argument(
        "--infer-types", action="store_true", help="type undeclared columns too"
    )
    lake.add_argument("lake", help="folder of the lakehouse")
    report.add_argument("--report", help="JSON file for the quality report")
    buckets.add_argument(
        "--no-buckets", dest="bucketed", action="store_false", help="keep silver plain"
    )
    database.add_argument("--database", default=lakehouse.DEFAULT_DATABASE)
    save.add_argument("--save", help="new folder for the whole result, as Parquet")
    date_range.add_argument(
        "--start", type=date.fromisoformat, help="first purchase date, as YYYY-MM-DD"
    )
    date_range.add_argument("--end", type=date.fromisoformat, help="last purchase date")
    for field in fields(ExperimentDesign):
        flag = "--" + field.name.replace("_", "-")
        design.add_argument(flag, type=type(field.default), default=field.default)

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.set_defaults(save=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("build", _build, exports, lake, report, buckets)
    add_command("rebuild", _rebuild, lake, report)
    add_command("compact-build", _compact_build, exports, lake, database)
    add_command("register", _register, lake, database)
    add_command("star", _star, lake, database)
    add_command("dashboard", _dashboard, lake, date_range, save)
    add_command("measures", _measures, lake, date_range, save).add_argument(
        "--by", nargs="*", default=[], metavar="COLUMN"
    )
    add_command("extract", _extract, lake).add_argument(
        "output", help="folder for the CSV files"
    )

    apply_changes = add_command("apply-changes", _apply_changes, lake)
    apply_changes.add_argument("changes", help="the order change feed, as Parquet")
    apply_changes.add_argument(
        "--skip-gate", action="store_true", help="publish without the checks"
    )

    experiment = add_command("experiment", _experiment, design)
    experiment.add_argument("fact", help="folder of the gold fact")
    experiment.add_argument(
        "output", help="folder for the assignments, metrics and result"
    )

    refresh = add_command("refresh", _refresh, exports, lake, buckets, design)
    refresh.add_argument(
        "--run-id", default=current_week(), help="default: this ISO week"
    )

    sql = add_command("sql", _sql, lake, save)
    sql.add_argument("file", type=Path)
    sql.add_argument(
        "--parameter",
        metavar="NAME=VALUE",
        help="value of a :NAME marker",
        **key_value_options,
    )

    query = add_command("query", _query, save)
    query.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of: %(choices)s"
    )
    query.add_argument("data", help="folder that holds TABLE.parquet for each table")
    query.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="such as as_of=now or output_dir=DIR",
        **key_value_options,
    )

    jobs = add_command("stream", _stream).add_subparsers(dest="job", required=True)
    for name, (job_class, spec, static_table) in STREAMS.items():
        job = jobs.add_parser(name, help=job_class.__doc__.partition("\n")[0])
        job.add_argument("feed", help=f"folder in which {spec.name} files arrive")
        if static_table:
            job.add_argument(
                "static", metavar=static_table, help="that table, as Parquet"
            )
        job.add_argument("output", help="folder for the job's tables and progress")
        job.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        job.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status: 0 on success, 1 on a `DataError`."""
    args = _create_parser().parse_args(argv)
    try:
        result = args.run(build_session(), args)
    except DataError as error:
        print(error, file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(50, truncate=False)
    return 0
